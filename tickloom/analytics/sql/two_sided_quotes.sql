-- The quotes with two valid prices that are not crossed, numbered within their symbol's day.
SELECT *,
       (bid_pr + ask_pr) / 2 AS mid,
       row_number() OVER (
           PARTITION BY trade_dt, symbol ORDER BY event_tm, event_seq_nb, exchange
       ) AS quote_nb
FROM eod_quotes
WHERE isfinite(bid_pr) AND isfinite(ask_pr) AND 0 < bid_pr AND bid_pr <= ask_pr
