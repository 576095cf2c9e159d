SELECT trade_dt, symbol, exchange, prior_dt, close_tm, last_trade_pr, close_pr
FROM {{prior_days}}
JOIN {{closing_trades}} USING (prior_dt)
WHERE trade_dt IN (SELECT trade_dt FROM eod_trades)
