WITH RECURSIVE steps AS (
    SELECT trade_dt, symbol, count(*) AS n_trades, 0 AS n_rounds, list(trade_pr) AS kept
    FROM {{valid_trades}}
    GROUP BY trade_dt, symbol
    UNION ALL
    SELECT trade_dt, symbol, n_trades, n_rounds + 1,
           [price FOR price IN kept IF abs(price - mean) <= allowed] AS still_kept
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS allowed FROM steps)
    WHERE len(still_kept) < len(kept)
)
SELECT trade_dt, symbol, n_trades, len(kept) AS n_kept, n_rounds,
       list_avg(kept) AS mean_pr, list_min(kept) AS low_pr, list_max(kept) AS high_pr
FROM steps
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY trade_dt, symbol)
