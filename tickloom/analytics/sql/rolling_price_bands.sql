SELECT * EXCLUDE (trade_nb),
       count(*) OVER span AS n_trades,
       min(trade_pr) OVER span AS low_pr,
       max(trade_pr) OVER span AS high_pr,
       stddev_samp(trade_pr) OVER span AS stddev_pr
FROM {{valid_trades}}
WINDOW span AS (PARTITION BY trade_dt, symbol ORDER BY event_tm RANGE INTERVAL 30 MINUTE PRECEDING)
