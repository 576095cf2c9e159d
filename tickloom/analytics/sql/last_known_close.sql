WITH days AS (SELECT DISTINCT trade_dt FROM eod_trades),
closes AS (
    SELECT d.trade_dt, symbol, exchange,
           max(t.trade_dt) AS close_dt,
           arg_max(trade_pr, (t.trade_dt, trade_nb)) AS close_pr
    FROM days d
    JOIN {{valid_trades}} t ON t.trade_dt < d.trade_dt
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*)::INTEGER
        FROM days d
        WHERE d.trade_dt > c.close_dt AND d.trade_dt < c.trade_dt) AS silent_days
FROM closes c
