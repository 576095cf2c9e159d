-- The greatest earlier date with trades, for every date with trades or quotes.
SELECT trade_dt,
       (SELECT max(t.trade_dt) FROM eod_trades t WHERE t.trade_dt < days.trade_dt) AS prior_dt
FROM (SELECT trade_dt FROM eod_trades UNION SELECT trade_dt FROM eod_quotes) days
