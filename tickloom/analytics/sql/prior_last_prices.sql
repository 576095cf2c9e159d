SELECT d.trade_dt, symbol, arg_max(trade_pr, trade_nb) AS prior_last_pr
FROM {{prior_days}} d
JOIN {{valid_trades}} t ON t.trade_dt = d.prior_dt
GROUP BY ALL
