SELECT trade_dt, symbol, event_tm,
       best_bid_pr, (sum(bid_size) FILTER (bid_pr = best_bid_pr))::BIGINT AS best_bid_size,
       best_ask_pr, (sum(ask_size) FILTER (ask_pr = best_ask_pr))::BIGINT AS best_ask_size
FROM {{standing_quotes}}
GROUP BY ALL
