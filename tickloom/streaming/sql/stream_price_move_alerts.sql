SELECT trade_dt, symbol,
       CASE WHEN trade_pr > prior_last_pr THEN 'up' ELSE 'down' END AS direction,
       event_tm, exchange, trade_pr, prior_last_pr
FROM {{valid_trades}}
JOIN {{prior_last_prices}} USING (trade_dt, symbol)
WHERE abs(trade_pr / prior_last_pr - 1) > 0.050000001
QUALIFY trade_nb = min(trade_nb) OVER (PARTITION BY trade_dt, symbol, direction)
