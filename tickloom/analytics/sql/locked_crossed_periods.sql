WITH moments AS (
    SELECT *,
           coalesce(best_bid_pr >= best_ask_pr, false) AS tight,
           lead(event_tm) OVER day AS next_tm,
           row_number() OVER day
               - row_number() OVER (PARTITION BY trade_dt, symbol, tight ORDER BY event_tm) AS run
    FROM {{consolidated_best_quotes}}
    WINDOW day AS (PARTITION BY trade_dt, symbol ORDER BY event_tm)
)
SELECT trade_dt, symbol,
       min(event_tm) AS start_tm,
       arg_max_null(next_tm, event_tm) AS end_tm,
       count(*) AS n_moments,
       max(best_bid_pr - best_ask_pr) AS max_overlap
FROM moments
WHERE tight
GROUP BY trade_dt, symbol, run
