WITH fields AS (
    SELECT *,
           unnest(['trade_pr', 'bid_pr', 'bid_size', 'ask_pr', 'ask_size']) AS field_name,
           unnest([trade_pr, bid_pr, bid_size, ask_pr, ask_size]) AS value
    FROM {{record_version_history}}
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, field_name,
       a.value AS old_value, z.value AS new_value,
       a.valid_from AS first_arrival_tm, z.valid_from AS final_arrival_tm
FROM fields a
JOIN fields z USING (rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, field_name)
WHERE a.version_nb = 1 AND z.is_current AND a.value IS DISTINCT FROM z.value
