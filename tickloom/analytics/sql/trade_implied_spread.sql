WITH ticks AS (
    SELECT *,
           ln(trade_pr / lag(trade_pr) OVER tape) AS over_last,
           ln(trade_pr / lead(trade_pr) OVER tape) AS over_next,
           coalesce(abs(over_last) > 0.25 AND abs(over_next) > 0.25 AND over_last * over_next > 0,
                    false) AS is_bad
    FROM {{valid_trades}}
    WINDOW tape AS (PARTITION BY trade_dt, symbol ORDER BY trade_nb)
), steps AS (
    SELECT trade_dt, symbol, is_bad,
           10000 * (ln(trade_pr) - ln(lag(trade_pr) OVER tape)) AS step,
           CASE WHEN NOT is_bad
                THEN 10000 * (ln(lag(trade_pr) OVER tape) - ln(lag(trade_pr, 2) OVER tape))
           END AS old_step
    FROM ticks
    WINDOW tape AS (PARTITION BY trade_dt, symbol, is_bad ORDER BY trade_nb)
)
SELECT trade_dt, symbol,
       count(old_step) AS n_pairs,
       CASE WHEN covar_pop(step, old_step) < -1e-9
            THEN 2 * sqrt(-covar_pop(step, old_step)) END AS implied_spread_bps,
       count(*) FILTER (is_bad) AS n_bad_ticks
FROM steps
GROUP BY ALL
HAVING n_pairs >= 10
