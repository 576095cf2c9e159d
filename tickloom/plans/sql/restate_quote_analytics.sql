WITH records AS MATERIALIZED (
    SELECT * FROM {{eod_merge_corrections}}
    WHERE trade_dt <= (SELECT max(trade_dt) FROM eod_quotes)
)
SELECT * FROM {{enriched_records}}
