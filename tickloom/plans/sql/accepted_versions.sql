-- The accepted version of each record among those of a table named versions.
SELECT *
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST,
             bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST
)
