WITH versions AS (SELECT * FROM {{ingest_market_feeds}} WHERE "partition" <> 'B'),
     records AS MATERIALIZED {{accepted_versions}}
SELECT * FROM {{enriched_records}}
