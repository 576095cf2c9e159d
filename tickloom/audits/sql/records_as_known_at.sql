SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, valid_from AS arrival_tm,
       trade_pr, bid_pr, bid_size, ask_pr, ask_size, NOT is_current AS superseded_later
FROM {{record_version_history}}
WHERE valid_from <= TIMESTAMP '2025-02-25 13:00:00'
  AND (is_current OR valid_to > TIMESTAMP '2025-02-25 13:00:00')
