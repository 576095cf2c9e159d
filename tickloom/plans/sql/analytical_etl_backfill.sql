SELECT * FROM {{enriched_quotes}}
