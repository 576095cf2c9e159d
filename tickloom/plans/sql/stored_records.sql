SELECT * REPLACE ('T' AS rec_type) FROM eod_trades
UNION ALL BY NAME
SELECT * REPLACE ('Q' AS rec_type) FROM eod_quotes
