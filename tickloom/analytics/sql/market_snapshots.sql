WITH grid AS (
    SELECT trade_dt, symbol,
           unnest(generate_series(
               trade_dt + TIME '09:30', trade_dt + TIME '16:00', INTERVAL 5 MINUTE
           )) AS snapshot_tm
    FROM (SELECT DISTINCT trade_dt, symbol FROM {{stored_records}})
), trades AS (
    SELECT * FROM {{valid_trades}}
    QUALIFY trade_nb = max(trade_nb) OVER (PARTITION BY trade_dt, symbol, event_tm)
), quotes AS (
    SELECT * FROM {{two_sided_quotes}}
    QUALIFY quote_nb = max(quote_nb) OVER (PARTITION BY trade_dt, symbol, event_tm)
)
SELECT g.*, t.event_tm AS trade_tm, t.trade_pr, q.event_tm AS quote_tm, q.bid_pr, q.ask_pr
FROM grid g
ASOF LEFT JOIN trades t
    ON t.trade_dt = g.trade_dt AND t.symbol = g.symbol AND t.event_tm <= g.snapshot_tm
ASOF LEFT JOIN quotes q
    ON q.trade_dt = g.trade_dt AND q.symbol = g.symbol AND q.event_tm <= g.snapshot_tm
