WITH moments AS (
    SELECT DISTINCT ON (trade_dt, symbol, event_tm)
           trade_dt, symbol, event_tm,
           avg(trade_pr) OVER (day RANGE INTERVAL 5 MINUTE PRECEDING) AS fast_avg_pr,
           avg(trade_pr) OVER (day RANGE INTERVAL 30 MINUTE PRECEDING) AS slow_avg_pr
    FROM {{valid_trades}}
    WINDOW day AS (PARTITION BY trade_dt, symbol ORDER BY event_tm)
)
SELECT trade_dt, symbol, event_tm,
       CASE WHEN fast_avg_pr > slow_avg_pr THEN 'up' ELSE 'down' END AS direction,
       fast_avg_pr, slow_avg_pr
FROM moments
WHERE abs(fast_avg_pr / slow_avg_pr - 1) > 1e-6
QUALIFY direction <> lag(direction) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm)
