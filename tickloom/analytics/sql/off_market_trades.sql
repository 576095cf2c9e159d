SELECT * EXCLUDE (trade_nb),
       count(*) OVER earlier AS n_reference,
       avg(trade_pr) OVER earlier AS reference_pr,
       trade_pr / reference_pr - 1 AS deviation
FROM {{valid_trades}}
WINDOW earlier AS (
    PARTITION BY trade_dt, symbol ORDER BY event_tm
    RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY n_reference >= 3 AND abs(deviation) > 0.05 + 1e-9
