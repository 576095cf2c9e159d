WITH counts AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_dt) - 1 AS days_before
    FROM (
        SELECT trade_dt, symbol, (2 * hour(event_tm) + minute(event_tm) // 30)::INTEGER AS slot,
               count(*) AS n_trades
        FROM eod_trades
        GROUP BY ALL
    )
), compared AS (
    SELECT *,
           least(days_before, 5) AS n_days,
           (SELECT coalesce(sum(e.n_trades), 0)
            FROM counts e
            WHERE e.symbol = c.symbol AND e.slot = c.slot
              AND c.days_before - e.days_before BETWEEN 1 AND 5) AS n_earlier
    FROM counts c
)
SELECT trade_dt, symbol, slot, n_trades, n_earlier / n_days AS usual_trades
FROM compared
WHERE n_days >= 2 AND n_trades >= 5 AND n_trades * n_days >= 3 * n_earlier
