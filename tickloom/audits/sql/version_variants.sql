-- Each distinct version with its number of rows, and whether it is of its record's last arrival.
SELECT *,
       arrival_tm = max(arrival_tm) OVER (
           PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
       ) AS is_last
FROM (SELECT *, count(*) AS copies FROM {{lake_versions}} GROUP BY ALL)
