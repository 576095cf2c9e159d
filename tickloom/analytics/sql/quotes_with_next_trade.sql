WITH moments AS (
    SELECT symbol, event_tm,
           arg_max(trade_pr, (event_seq_nb, exchange, trade_dt)) AS trade_pr,
           arg_max(mov_avg_pr, (event_seq_nb, exchange, trade_dt)) AS mov_avg_pr
    FROM {{trade_moving_average}}
    GROUP BY ALL
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       p.trade_pr AS next_trade_pr, a.mov_avg_pr AS next_mov_avg_pr
FROM eod_quotes q
ASOF LEFT JOIN (SELECT * FROM moments WHERE trade_pr IS NOT NULL) p
    ON p.symbol = q.symbol AND q.event_tm <= p.event_tm
ASOF LEFT JOIN (SELECT * FROM moments WHERE mov_avg_pr IS NOT NULL) a
    ON a.symbol = q.symbol AND q.event_tm <= a.event_tm
