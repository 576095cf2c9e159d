-- Each exchange's last quote of every moment, with a null price on a side that is not live.
SELECT trade_dt, symbol, exchange, event_tm, bid_size, ask_size,
       CASE WHEN isfinite(bid_pr) AND bid_pr > 0 AND bid_size > 0 THEN bid_pr END AS bid_pr,
       CASE WHEN isfinite(ask_pr) AND ask_pr > 0 AND ask_size > 0 THEN ask_pr END AS ask_pr
FROM eod_quotes
QUALIFY event_seq_nb = max(event_seq_nb) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm)
