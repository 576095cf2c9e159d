SELECT trade_dt, symbol,
       count(*) AS n_returns, sqrt(sum(r * r)) AS realized_vol, max(abs(r)) AS max_abs_return
FROM {{five_minute_returns}}
GROUP BY ALL
