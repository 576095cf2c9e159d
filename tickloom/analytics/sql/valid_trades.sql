-- The trades with a finite price above zero, numbered within their symbol's day.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       row_number() OVER (
           PARTITION BY trade_dt, symbol ORDER BY event_tm, event_seq_nb, exchange
       ) AS trade_nb
FROM eod_trades
WHERE isfinite(trade_pr) AND trade_pr > 0
