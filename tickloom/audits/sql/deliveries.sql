-- The version that counts for each record and arrival time.
SELECT *
FROM {{lake_versions}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm
    ORDER BY trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
             ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST
)
