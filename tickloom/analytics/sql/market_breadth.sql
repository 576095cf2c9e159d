WITH marks AS (
    SELECT trade_dt,
           unnest(generate_series(
               trade_dt + TIME '10:00', trade_dt + TIME '16:00', INTERVAL 30 MINUTE
           )) AS mark_tm
    FROM (SELECT DISTINCT trade_dt FROM eod_trades)
    WHERE trade_dt > (SELECT min(trade_dt) FROM eod_trades)
), prices AS (
    SELECT m.trade_dt, mark_tm, symbol, arg_max(trade_pr, trade_nb) AS price
    FROM marks m
    LEFT JOIN {{valid_trades}} t ON t.trade_dt = m.trade_dt AND t.event_tm <= m.mark_tm
    GROUP BY ALL
)
SELECT trade_dt, mark_tm,
       count(*) FILTER (price > prior_last_pr) AS advancing,
       count(*) FILTER (price < prior_last_pr) AS declining,
       count(*) FILTER (price = prior_last_pr) AS unchanged
FROM prices
LEFT JOIN {{prior_last_prices}} USING (trade_dt, symbol)
GROUP BY ALL
