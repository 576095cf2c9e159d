WITH records AS {{stored_records}},
silences AS (
    SELECT trade_dt, exchange, event_tm AS silent_from,
           lead(event_tm) OVER (PARTITION BY trade_dt, exchange ORDER BY event_tm) AS silent_to
    FROM records
    QUALIFY silent_to > silent_from + INTERVAL 5 MINUTE
)
SELECT *,
       (SELECT count(*)
        FROM records r
        WHERE r.trade_dt = s.trade_dt AND r.exchange <> s.exchange
          AND r.event_tm > s.silent_from AND r.event_tm < s.silent_to) AS other_events
FROM silences s
