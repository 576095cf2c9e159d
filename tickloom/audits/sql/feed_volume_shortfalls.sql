WITH counts AS (
    SELECT trade_dt, exchange, count(*) AS n FROM {{stored_records}} GROUP BY ALL
), due AS (
    SELECT DISTINCT later.trade_dt, seen.exchange
    FROM counts seen JOIN counts later ON later.trade_dt >= seen.trade_dt
), judged AS (
    SELECT trade_dt, exchange,
           coalesce(n, 0) AS n_records,
           (SELECT list_median(list(earlier.n ORDER BY earlier.trade_dt DESC)[:5])
            FROM counts earlier
            WHERE earlier.exchange = due.exchange AND earlier.trade_dt < due.trade_dt
           ) AS usual_records
    FROM due LEFT JOIN counts USING (trade_dt, exchange)
)
SELECT * FROM judged WHERE n_records < usual_records / 2
