WITH placed AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, event_tm)
               - to_minutes(unnest([0, 5, 10, 15, 20, 25])) AS window_start
    FROM {{valid_trades}}
)
SELECT trade_dt, symbol, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS n_trades, avg(trade_pr) AS avg_pr
FROM placed
GROUP BY ALL
