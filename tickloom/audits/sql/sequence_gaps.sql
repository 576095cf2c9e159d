SELECT trade_dt, symbol, exchange,
       event_seq_nb + 1 AS first_missing,
       lead(event_seq_nb) OVER (
           PARTITION BY trade_dt, symbol, exchange ORDER BY event_seq_nb
       ) - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing
FROM (SELECT DISTINCT trade_dt, symbol, exchange, event_seq_nb FROM {{stored_records}})
QUALIFY n_missing > 0
