SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb,
       count(*) FILTER (q.event_tm < t.event_tm) AS quotes_before,
       count(*) FILTER (q.event_tm >= t.event_tm) AS quotes_after,
       max(bid_pr) FILTER (isfinite(bid_pr) AND bid_pr > 0) AS max_bid_pr,
       min(ask_pr) FILTER (isfinite(ask_pr) AND ask_pr > 0) AS min_ask_pr
FROM eod_trades t
LEFT JOIN eod_quotes q
    ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol
    AND q.event_tm BETWEEN t.event_tm - INTERVAL 1 SECOND AND t.event_tm + INTERVAL 1 SECOND
GROUP BY ALL
