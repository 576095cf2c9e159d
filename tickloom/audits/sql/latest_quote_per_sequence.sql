SELECT * EXCLUDE (trade_pr, "partition")
FROM common_events
WHERE "partition" = 'Q' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND event_seq_nb IS NOT NULL
QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, event_seq_nb)
