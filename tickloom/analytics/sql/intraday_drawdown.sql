WITH trades AS (
    SELECT *,
           max(trade_pr) OVER (PARTITION BY trade_dt, symbol ORDER BY trade_nb) AS peak_pr,
           1 - trade_pr / peak_pr AS drawdown
    FROM {{valid_trades}}
), troughs AS (
    SELECT *
    FROM trades
    QUALIFY 1 = row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY drawdown DESC, trade_nb)
)
SELECT trade_dt, symbol, drawdown AS max_drawdown,
       (SELECT min(p.event_tm)
        FROM trades p
        WHERE p.trade_dt = t.trade_dt AND p.symbol = t.symbol
          AND p.trade_pr = t.peak_pr) AS peak_tm,
       peak_pr, event_tm AS trough_tm, trade_pr AS trough_pr
FROM troughs t
