WITH spellings AS (
    SELECT symbol, count(*) AS n_records, min(trade_dt) AS first_dt, max(trade_dt) AS last_dt
    FROM {{stored_records}}
    GROUP BY ALL
)
SELECT symbol, first_value(symbol) OVER alike AS usual_symbol, n_records, first_dt, last_dt
FROM spellings
WINDOW alike AS (
    PARTITION BY translate(
        trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
    ORDER BY n_records DESC, symbol
)
QUALIFY symbol <> usual_symbol
