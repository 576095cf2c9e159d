SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       count(*) AS n_variants, sum(copies)::BIGINT AS n_rows, is_last AS unresolved
FROM {{version_variants}}
GROUP BY ALL
HAVING count(*) > 1
