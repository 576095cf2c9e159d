SELECT * FROM {{enriched_quotes}} WHERE trade_dt = (SELECT max(trade_dt) FROM eod_quotes)
