SELECT symbol,
       count(*) AS n_returns,
       CASE WHEN min(m) < max(m) THEN regr_slope(r, m) END AS beta,
       CASE WHEN min(m) < max(m) THEN regr_intercept(r, m) END AS alpha,
       CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN pow(corr(r, m), 2) END AS r_squared
FROM (SELECT *, avg(r) OVER (PARTITION BY trade_dt, period_start) AS m FROM {{half_hour_returns}})
GROUP BY symbol
HAVING count(*) >= 10
