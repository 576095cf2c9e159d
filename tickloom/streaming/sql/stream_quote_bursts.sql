WITH gaps AS (
    SELECT *, event_tm > lag(event_tm) OVER venue + INTERVAL 1 SECOND AS after_pause
    FROM eod_quotes
    WINDOW venue AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm)
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER venue AS run
    FROM gaps
    WINDOW venue AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm)
)
SELECT trade_dt, symbol, exchange,
       min(event_tm) AS start_tm, max(event_tm) AS end_tm, count(*) AS n_quotes
FROM runs
GROUP BY trade_dt, symbol, exchange, run
HAVING count(*) >= 10
