WITH venues AS (SELECT DISTINCT trade_dt, symbol, exchange AS better_exchange FROM eod_quotes),
rivals AS (
    SELECT * EXCLUDE (trade_nb)
    FROM {{valid_trades}} JOIN venues USING (trade_dt, symbol)
    WHERE better_exchange <> exchange
), offers AS (
    SELECT t.*, unnest(['bid', 'ask']) AS side, unnest([q.bid_pr, q.ask_pr]) AS better_pr
    FROM rivals t
    ASOF JOIN {{live_quotes}} q
        ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.better_exchange
        AND q.event_tm < t.event_tm
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, side, trade_pr,
       better_pr, better_exchange
FROM offers
WHERE (side = 'ask' AND trade_pr > better_pr) OR (side = 'bid' AND trade_pr < better_pr)
QUALIFY 1 = row_number() OVER (
    PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb, side
    ORDER BY CASE side WHEN 'ask' THEN better_pr ELSE -better_pr END, better_exchange
)
