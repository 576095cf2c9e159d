SELECT trade_dt, 'Q' AS rec_type, symbol, event_tm, event_seq_nb, exchange, COLUMNS('^(bid|ask)_')
FROM eod_quotes
UNION BY NAME
SELECT 'T' AS rec_type, * FROM {{trade_moving_average}}
