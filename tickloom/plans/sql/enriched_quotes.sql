WITH moments AS (
    SELECT trade_dt, symbol, event_tm,
           arg_max(trade_pr, (event_seq_nb, exchange)) AS trade_pr,
           max(mov_avg_pr) AS mov_avg_pr
    FROM {{trade_moving_average}}
    GROUP BY ALL
)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange, COLUMNS('^(bid|ask)_'),
       p.trade_pr AS last_trade_pr,
       a.mov_avg_pr AS last_mov_avg_pr,
       q.bid_pr - c.close_pr AS bid_pr_mv,
       q.ask_pr - c.close_pr AS ask_pr_mv
FROM eod_quotes q
ASOF LEFT JOIN (SELECT * FROM moments WHERE trade_pr IS NOT NULL) p
    ON p.trade_dt = q.trade_dt AND p.symbol = q.symbol AND p.event_tm <= q.event_tm
ASOF LEFT JOIN (SELECT * FROM moments WHERE mov_avg_pr IS NOT NULL) a
    ON a.trade_dt = q.trade_dt AND a.symbol = q.symbol AND a.event_tm <= q.event_tm
LEFT JOIN {{prior_days}} d ON d.trade_dt = q.trade_dt
LEFT JOIN {{closing_trades}} c
    ON c.prior_dt = d.prior_dt AND c.symbol = q.symbol AND c.exchange = q.exchange
