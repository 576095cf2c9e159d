WITH reused AS (
    SELECT trade_dt, symbol, exchange, event_seq_nb, max(event_tm) AS last_tm
    FROM {{stored_records}}
    GROUP BY ALL
    HAVING count(DISTINCT event_tm) > 1
)
SELECT trade_dt, symbol, exchange,
       count(*) AS n_reused,
       min(event_seq_nb) AS first_reused, max(event_seq_nb) AS last_reused,
       min(last_tm) AS reused_from
FROM reused
GROUP BY ALL
