SELECT trade_dt, "partition" AS rec_type, symbol AS stock_symbol, exchange AS stock_exchange,
       event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size,
       max(arrival_tm) OVER (
           PARTITION BY "partition", exchange, event_tm, event_seq_nb
       ) AS latest_arrival_tm,
       coalesce(arrival_tm = latest_arrival_tm, false) AS is_latest
FROM common_events
WHERE "partition" IN ('T', 'Q')
  AND trade_dt = DATE '2025-02-24' AND symbol = 'ZQVA' AND event_seq_nb IN (1, 10)
