WITH loads AS (
    SELECT trade_dt, exchange, event_tm,
           count(*) OVER (feed RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS in_second,
           count(*) OVER (feed RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS in_minute
    FROM {{stored_records}}
    WINDOW feed AS (PARTITION BY trade_dt, exchange ORDER BY epoch_us(event_tm))
)
SELECT trade_dt, exchange,
       count(*) AS n_events,
       max(in_second) AS peak_second_events,
       first(event_tm ORDER BY in_second DESC, event_tm) AS peak_second_tm,
       max(in_minute) AS peak_minute_events,
       first(event_tm ORDER BY in_minute DESC, event_tm) AS peak_minute_tm
FROM loads
GROUP BY ALL
