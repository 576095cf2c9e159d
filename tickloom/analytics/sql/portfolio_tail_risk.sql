WITH held AS (
    SELECT * FROM {{half_hour_returns}} QUALIFY count(*) OVER (PARTITION BY symbol) >= 10
), losses AS (
    SELECT symbol, trade_dt, period_start,
           coalesce(1 - exp(r), 0) AS loss,
           avg(coalesce(1 - exp(r), 0)) OVER scenario AS portfolio_loss,
           count(*) OVER scenario AS n_held
    FROM (SELECT DISTINCT symbol FROM held)
    CROSS JOIN (SELECT DISTINCT trade_dt, period_start FROM held)
    LEFT JOIN held USING (symbol, trade_dt, period_start)
    WINDOW scenario AS (PARTITION BY trade_dt, period_start)
), ranked AS (
    SELECT *,
           ceil(count(*) OVER own / 20) AS n_tail,
           row_number() OVER (own ORDER BY loss DESC) AS place,
           row_number() OVER (own ORDER BY portfolio_loss DESC, trade_dt, period_start) AS turn
    FROM losses
    WINDOW own AS (PARTITION BY symbol)
)
SELECT symbol,
       count(*) AS n_scenarios,
       min(loss) FILTER (place <= n_tail) AS value_at_risk,
       avg(loss) FILTER (place <= n_tail) AS expected_shortfall,
       avg(loss / n_held) FILTER (turn <= n_tail) AS contribution,
       min(portfolio_loss) FILTER (turn <= n_tail) AS portfolio_var,
       avg(portfolio_loss) FILTER (turn <= n_tail) AS portfolio_shortfall
FROM ranked
GROUP BY symbol
