SELECT trade_dt, exchange, rec_type,
       sum(copies)::BIGINT AS rows_in,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (NOT is_last) AS superseded_rows,
       count(*) FILTER (is_last)
           - count(DISTINCT (symbol, event_tm, event_seq_nb)) AS conflicting_rows,
       count(DISTINCT (symbol, event_tm, event_seq_nb)) AS loaded_rows
FROM {{version_variants}}
GROUP BY ALL
