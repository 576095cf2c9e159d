WITH incoming AS (
    SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
           count(*) AS incoming_rows, max(arrival_tm) AS incoming_arrival_tm
    FROM {{lake_versions}}
    GROUP BY ALL
)
SELECT incoming.*,
       arrival_tm AS stored_arrival_tm,
       CASE WHEN arrival_tm IS NULL THEN 'insert'
            WHEN incoming_arrival_tm > arrival_tm THEN 'update'
            WHEN incoming_arrival_tm = arrival_tm THEN 'replay'
            ELSE 'stale'
       END AS action
FROM incoming
LEFT JOIN {{stored_records}} USING (rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
