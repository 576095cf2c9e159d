SELECT * FROM {{ingest_market_feeds}}
