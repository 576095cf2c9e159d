WITH neighbours AS (
    SELECT *, lag(r) OVER (PARTITION BY trade_dt, symbol ORDER BY period_start) AS earlier
    FROM {{five_minute_returns}}
)
SELECT trade_dt, symbol,
       count(*) AS n_returns,
       sum(r * r) AS realized_variance,
       pi() / 2 * sum(abs(r * earlier)) * n_returns / (n_returns - 1) AS steady_variance,
       CASE WHEN steady_variance < realized_variance
            THEN 1 - steady_variance / realized_variance ELSE 0 END AS jump_share
FROM neighbours
GROUP BY trade_dt, symbol
HAVING n_returns >= 10
