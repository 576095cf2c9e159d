-- The lake's trades and quotes that have an identity and an arrival time.
SELECT trade_dt, "partition" AS rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       CASE WHEN "partition" = 'T' THEN trade_pr END AS trade_pr,
       CASE WHEN "partition" = 'Q' THEN bid_pr END AS bid_pr,
       CASE WHEN "partition" = 'Q' THEN bid_size END AS bid_size,
       CASE WHEN "partition" = 'Q' THEN ask_pr END AS ask_pr,
       CASE WHEN "partition" = 'Q' THEN ask_size END AS ask_size
FROM common_events
WHERE "partition" IN ('T', 'Q')
  AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
