WITH mids AS {{venue_mids}},
met AS (
    SELECT t.*, a.mid AS m0, z.mid AS m5,
           CASE WHEN abs(trade_pr - m0) > 1e-9 THEN sign(trade_pr - m0)::DOUBLE ELSE 0 END AS s
    FROM {{valid_trades}} t
    ASOF JOIN mids a
        ON a.trade_dt = t.trade_dt AND a.symbol = t.symbol AND a.exchange = t.exchange
        AND a.event_tm < t.event_tm
    ASOF JOIN mids z
        ON z.trade_dt = t.trade_dt AND z.symbol = t.symbol AND z.exchange = t.exchange
        AND z.event_tm <= t.event_tm + INTERVAL 5 MINUTE
)
SELECT trade_dt, symbol, exchange,
       count(*) AS n_trades,
       avg(20000 * s * (trade_pr - m0) / m0) AS effective_bps,
       avg(20000 * s * (m5 - m0) / m0) AS impact_bps,
       effective_bps - impact_bps AS realized_bps
FROM met
GROUP BY trade_dt, symbol, exchange
