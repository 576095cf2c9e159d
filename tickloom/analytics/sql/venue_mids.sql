-- Each exchange's last two-sided quote of every moment.
SELECT *
FROM {{two_sided_quotes}}
QUALIFY quote_nb = max(quote_nb) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm)
