WITH eod_trades AS (SELECT * FROM {{eod_load}} WHERE rec_type = 'T')
SELECT * EXCLUDE (bar_minutes, avg_pr) FROM {{trade_price_bars}} WHERE bar_minutes = 5
