WITH RECURSIVE trades AS MATERIALIZED {{valid_trades}},
walk AS (
    SELECT trade_dt, symbol, trade_nb, event_tm, trade_pr,
           1::BIGINT AS bar_nb, trade_pr AS open_pr, false AS ends_bar
    FROM trades
    WHERE trade_nb = 1
    UNION ALL
    SELECT t.trade_dt, t.symbol, t.trade_nb, t.event_tm, t.trade_pr,
           CASE WHEN w.ends_bar THEN w.bar_nb + 1 ELSE w.bar_nb END,
           CASE WHEN w.ends_bar THEN t.trade_pr ELSE w.open_pr END,
           NOT w.ends_bar AND abs(t.trade_pr / w.open_pr - 1) > 0.01 + 1e-9
    FROM walk w
    JOIN trades t
        ON t.trade_dt = w.trade_dt AND t.symbol = w.symbol AND t.trade_nb = w.trade_nb + 1
)
SELECT trade_dt, symbol, bar_nb,
       min(event_tm) AS start_tm,
       max(event_tm) AS end_tm,
       open_pr,
       arg_max(trade_pr, trade_nb) AS close_pr,
       count(*) AS n_trades,
       bool_or(ends_bar) AS complete
FROM walk
GROUP BY ALL
