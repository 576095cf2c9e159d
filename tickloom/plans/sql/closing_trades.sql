-- The last trade of each symbol, exchange and day.
SELECT trade_dt AS prior_dt, symbol, exchange,
       event_tm AS close_tm, trade_pr AS last_trade_pr, mov_avg_pr AS close_pr
FROM {{trade_moving_average}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC
)
