WITH records AS (
    SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
           min(epoch_us(arrival_tm) - epoch_us(event_tm)) AS delay,
           min(arrival_tm) AS first_arrival_tm,
           max(arrival_tm) AS last_arrival_tm
    FROM {{lake_versions}}
    GROUP BY ALL
)
SELECT trade_dt, exchange,
       count(*) AS n_records,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_us,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_us,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_us,
       max(delay) AS max_us,
       count(*) FILTER (first_arrival_tm::DATE > trade_dt) AS late_records,
       count(*) FILTER (last_arrival_tm::DATE > trade_dt) AS unsettled_records
FROM records
GROUP BY trade_dt, exchange
