WITH trades AS {{valid_trades}},
met AS (
    SELECT t.*, q.bid_pr, q.ask_pr, q.mid,
           (SELECT arg_max(e.trade_pr, e.trade_nb)
            FROM trades e
            WHERE e.trade_dt = t.trade_dt AND e.symbol = t.symbol AND e.exchange = t.exchange
              AND e.trade_nb < t.trade_nb AND e.trade_pr <> t.trade_pr) AS other_pr
    FROM trades t
    ASOF LEFT JOIN {{venue_mids}} q
        ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange
        AND q.event_tm < t.event_tm
)
SELECT * EXCLUDE (trade_nb, mid, other_pr),
       CASE WHEN trade_pr - mid > 1e-9 THEN 'buy'
            WHEN mid - trade_pr > 1e-9 THEN 'sell'
            WHEN trade_pr > other_pr THEN 'buy'
            WHEN trade_pr < other_pr THEN 'sell'
            ELSE 'unknown'
       END AS side,
       CASE WHEN abs(trade_pr - mid) > 1e-9 THEN 'quote'
            WHEN other_pr IS NOT NULL THEN 'tick'
            ELSE 'unknown'
       END AS basis
FROM met
