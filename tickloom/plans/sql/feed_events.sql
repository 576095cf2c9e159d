-- One event per line, with the feed it came from.
WITH lines AS {{parsed_lines}}
SELECT feed, trade_dt, rec_type, symbol, exchange, event_tm,
       event_seq_nb::BIGINT AS event_seq_nb, arrival_tm,
       CASE WHEN rec_type = 'T' THEN trade_pr END AS trade_pr,
       CASE WHEN rec_type = 'Q' THEN bid_pr END AS bid_pr,
       CASE WHEN rec_type = 'Q' THEN bid_size END AS bid_size,
       CASE WHEN rec_type = 'Q' THEN ask_pr END AS ask_pr,
       CASE WHEN rec_type = 'Q' THEN ask_size END AS ask_size,
       rec_type AS "partition"
FROM lines
WHERE well_formed
UNION ALL BY NAME
SELECT feed, 'B' AS "partition" FROM lines WHERE NOT well_formed
