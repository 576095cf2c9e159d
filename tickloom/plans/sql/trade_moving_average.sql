SELECT symbol, exchange, trade_dt, event_tm, event_seq_nb, trade_pr,
       avg(trade_pr) OVER (
           PARTITION BY trade_dt, symbol ORDER BY event_tm
           RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW
       ) AS mov_avg_pr
FROM eod_trades
