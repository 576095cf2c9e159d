-- The quote that each exchange has standing at each moment of a symbol, and the best prices then.
WITH moments AS (
    SELECT *, lead(event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS next_tm
    FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM eod_quotes)
), grid AS (
    SELECT *
    FROM moments
    JOIN (SELECT DISTINCT trade_dt, symbol, exchange FROM eod_quotes) USING (trade_dt, symbol)
)
SELECT *, max(bid_pr) OVER moment AS best_bid_pr, min(ask_pr) OVER moment AS best_ask_pr
FROM grid
ASOF JOIN {{live_quotes}} USING (trade_dt, symbol, exchange, event_tm)
WINDOW moment AS (PARTITION BY trade_dt, symbol, event_tm)
