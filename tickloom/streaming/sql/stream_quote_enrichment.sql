SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
       bid_pr, bid_size, ask_pr, ask_size, last_trade_pr, last_mov_avg_pr
FROM {{enriched_quotes}}
