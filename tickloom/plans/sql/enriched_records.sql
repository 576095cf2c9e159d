-- The enriched quotes of a table named records, which takes the place of the stored tables.
WITH eod_trades AS (SELECT * FROM records WHERE rec_type = 'T'),
     eod_quotes AS (SELECT * FROM records WHERE rec_type = 'Q')
SELECT * FROM {{enriched_quotes}}
