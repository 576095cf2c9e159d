SELECT trade_dt, exchange,
       count(*) AS n_quotes,
       count(DISTINCT symbol) AS n_symbols,
       count(*) FILTER (q.last_trade_pr IS NULL) AS without_last_trade,
       count(*) FILTER (close_pr IS NULL) AS without_close
FROM {{enriched_quotes}} q
LEFT JOIN {{prior_days}} USING (trade_dt)
LEFT JOIN {{closing_trades}} USING (prior_dt, symbol, exchange)
GROUP BY ALL
