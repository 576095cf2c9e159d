WITH counts AS (
    SELECT CASE grouping(trade_dt, symbol)
               WHEN 0 THEN 'symbol_day' WHEN 1 THEN 'day' ELSE 'total'
           END AS level,
           trade_dt, symbol, exchange,
           count(*) FILTER (rec_type = 'T') AS n_trades,
           count(*) FILTER (rec_type = 'Q') AS n_quotes
    FROM {{stored_records}}
    GROUP BY exchange, ROLLUP (trade_dt, symbol)
)
SELECT *,
       n_trades / nullif(sum(n_trades) OVER exchanges, 0) AS trade_share,
       n_quotes / nullif(sum(n_quotes) OVER exchanges, 0) AS quote_share,
       n_quotes / nullif(n_trades, 0) AS quotes_per_trade
FROM counts
WINDOW exchanges AS (PARTITION BY level, trade_dt, symbol)
