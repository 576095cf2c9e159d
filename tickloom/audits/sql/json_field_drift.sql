WITH daily AS (
    SELECT landing_dt,
           key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type)
           END AS json_type,
           count(*) AS n_lines
    FROM json_lines JOIN {{json_members}} USING (line)
    GROUP BY ALL
)
SELECT *,
       min(landing_dt) OVER (PARTITION BY field_name, json_type) AS first_seen_dt,
       field_name IN ('trade_dt', 'file_tm', 'event_type', 'symbol', 'event_tm', 'event_seq_nb',
                      'exchange', 'price', 'bid_pr', 'bid_size', 'ask_pr', 'ask_size') AS in_schema
FROM daily
