SELECT symbol, exchange, trade_dt, event_tm, event_seq_nb, arrival_tm,
       bid_pr, bid_size, ask_pr, ask_size
FROM {{eod_load}}
WHERE rec_type = 'Q'
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, exchange ORDER BY trade_dt DESC, event_tm DESC, event_seq_nb DESC
)
