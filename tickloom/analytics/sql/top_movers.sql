SELECT trade_dt,
       CASE WHEN day_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (
           PARTITION BY trade_dt, day_return > 0 ORDER BY abs(day_return) DESC, symbol
       ))::INTEGER AS mover_rank,
       symbol, last_pr, prior_last_pr, day_return
FROM {{daily_symbol_summary}}
WHERE day_return <> 0
QUALIFY mover_rank <= 10
