-- Each symbol's return in every period, 0 where it has none; thin and constant series are left out.
WITH changes AS {{half_hour_returns}}
SELECT symbol, trade_dt, period_start, coalesce(changes.r, 0) AS value
FROM (SELECT symbol FROM changes GROUP BY symbol HAVING count(*) >= 10)
JOIN (SELECT DISTINCT trade_dt, period_start FROM changes) ON true
LEFT JOIN changes USING (symbol, trade_dt, period_start)
QUALIFY min(value) OVER (PARTITION BY symbol) < max(value) OVER (PARTITION BY symbol)
