SELECT * FROM common_events
UNION ALL BY NAME
SELECT * FROM {{ingest_market_feeds}}
