WITH timed AS (
    SELECT *,
           epoch_us(lead(event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY trade_nb))
               - epoch_us(event_tm) AS stood_us
    FROM {{valid_trades}}
), days AS (
    SELECT trade_dt, symbol,
           arg_min(trade_pr, trade_nb) AS open_pr,
           max(trade_pr) AS high_pr,
           min(trade_pr) AS low_pr,
           arg_max(trade_pr, trade_nb) AS last_pr,
           count(*) AS n_trades,
           sum(trade_pr * stood_us) / nullif(sum(stood_us), 0) AS twap_pr
    FROM timed
    GROUP BY ALL
)
SELECT *, open_pr / prior_last_pr - 1 AS overnight_gap, last_pr / prior_last_pr - 1 AS day_return
FROM days
LEFT JOIN {{prior_last_prices}} USING (trade_dt, symbol)
