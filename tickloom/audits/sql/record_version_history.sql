SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
       (row_number() OVER record)::INTEGER AS version_nb,
       arrival_tm AS valid_from,
       lead(arrival_tm) OVER record AS valid_to,
       valid_to IS NULL AS is_current,
       trade_pr, bid_pr, bid_size, ask_pr, ask_size
FROM {{deliveries}}
WINDOW record AS (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm
)
