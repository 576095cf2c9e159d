-- The change of each symbol's last mid from one five-minute interval with quotes to the next.
WITH mids AS (
    SELECT trade_dt, symbol, time_bucket(INTERVAL 5 MINUTE, event_tm) AS period_start,
           arg_max(mid, quote_nb) AS mid
    FROM {{two_sided_quotes}}
    GROUP BY ALL
)
SELECT *, ln(mid / lag(mid) OVER (PARTITION BY trade_dt, symbol ORDER BY period_start)) AS r
FROM mids
QUALIFY r IS NOT NULL
