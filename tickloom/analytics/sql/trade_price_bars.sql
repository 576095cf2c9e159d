SELECT bar_minutes, trade_dt, symbol,
       time_bucket(to_minutes(bar_minutes), event_tm) AS bar_start,
       arg_min(trade_pr, trade_nb) AS open_pr,
       max(trade_pr) AS high_pr,
       min(trade_pr) AS low_pr,
       arg_max(trade_pr, trade_nb) AS close_pr,
       avg(trade_pr) AS avg_pr,
       count(*) AS n_trades
FROM (SELECT *, unnest([1, 5, 30]) AS bar_minutes FROM {{valid_trades}})
GROUP BY ALL
