-- Every line of both feeds with its typed fields, which count only if well_formed.
WITH json_fields AS (
    SELECT line,
           max(text) FILTER (key = 'trade_dt' AND type = 'VARCHAR') AS trade_dt,
           max(text) FILTER (key = 'file_tm' AND type = 'VARCHAR') AS arrival_tm,
           max(text) FILTER (key = 'event_type' AND type = 'VARCHAR') AS rec_type,
           max(text) FILTER (key = 'symbol' AND type = 'VARCHAR') AS symbol,
           max(text) FILTER (key = 'event_tm' AND type = 'VARCHAR') AS event_tm,
           max(text) FILTER (key = 'event_seq_nb' AND type LIKE '%INT') AS event_seq_nb,
           max(text) FILTER (key = 'exchange' AND type = 'VARCHAR') AS exchange,
           max(text) FILTER (key = 'price' AND type <> 'VARCHAR') AS trade_pr,
           max(text) FILTER (key = 'bid_pr' AND type <> 'VARCHAR') AS bid_pr,
           max(text) FILTER (key = 'bid_size' AND type LIKE '%INT') AS bid_size,
           max(text) FILTER (key = 'ask_pr' AND type <> 'VARCHAR') AS ask_pr,
           max(text) FILTER (key = 'ask_size' AND type LIKE '%INT') AS ask_size
    FROM {{json_members}}
    GROUP BY line
), texts AS (
    SELECT 'json' AS feed, * FROM json_lines LEFT JOIN json_fields USING (line)
    UNION ALL BY NAME
    SELECT 'csv' AS feed, file_path, landing_dt, line,
           f[1] AS trade_dt, f[2] AS arrival_tm, f[3] AS rec_type, f[4] AS symbol,
           f[5] AS event_tm, f[6] AS event_seq_nb, f[7] AS exchange, f[8] AS trade_pr,
           f[8] AS bid_pr, f[9] AS bid_size, f[10] AS ask_pr, f[11] AS ask_size
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
), typed AS (
    SELECT feed, file_path, landing_dt, line, rec_type, symbol, exchange,
           try_cast(regexp_extract(trade_dt, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS trade_dt,
           try_cast(regexp_extract(
               COLUMNS('^(event_tm|arrival_tm)$'),
               '^\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6}$'
           ) AS TIMESTAMP) AS "\1",
           try_cast(regexp_extract(
               COLUMNS('^(event_seq_nb|bid_size|ask_size)$'), '^ *[+-]?\d+ *$'
           ) AS INTEGER) AS "\1",
           try_cast(regexp_extract(
               COLUMNS('^(trade_pr|bid_pr|ask_pr)$'),
               '(?i)^ *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *$'
           ) AS DOUBLE) AS "\1"
    FROM texts
)
SELECT *,
       trade_dt IS NOT NULL AND arrival_tm IS NOT NULL AND symbol IS NOT NULL
       AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND exchange IS NOT NULL
       AND CASE rec_type
               WHEN 'T' THEN trade_pr IS NOT NULL
               WHEN 'Q' THEN bid_pr IS NOT NULL AND bid_size IS NOT NULL
                             AND ask_pr IS NOT NULL AND ask_size IS NOT NULL
               ELSE false
           END AS well_formed
FROM typed
