SELECT t.* EXCLUDE (trade_nb),
       weighted_avg(
           e.trade_pr, pow(0.5, (epoch_us(t.event_tm) - epoch_us(e.event_tm)) / 1.8e9)
       ) AS decayed_avg_pr
FROM {{valid_trades}} t
JOIN {{valid_trades}} e
    ON e.trade_dt = t.trade_dt AND e.symbol = t.symbol AND e.event_tm <= t.event_tm
GROUP BY ALL
