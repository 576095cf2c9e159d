WITH flows AS (
    SELECT trade_dt, symbol, event_tm,
           CASE WHEN bid_pr > lag(bid_pr) OVER venue THEN bid_size::BIGINT
                WHEN bid_pr < lag(bid_pr) OVER venue THEN -lag(bid_size) OVER venue
                ELSE bid_size - lag(bid_size) OVER venue
           END AS bid_flow,
           CASE WHEN ask_pr < lag(ask_pr) OVER venue THEN ask_size::BIGINT
                WHEN ask_pr > lag(ask_pr) OVER venue THEN -lag(ask_size) OVER venue
                ELSE ask_size - lag(ask_size) OVER venue
           END AS ask_flow
    FROM {{two_sided_quotes}}
    WHERE bid_size > 0 AND ask_size > 0
    WINDOW venue AS (PARTITION BY trade_dt, symbol, exchange ORDER BY quote_nb)
)
SELECT trade_dt, symbol, time_bucket(INTERVAL 5 MINUTE, event_tm) AS interval_start,
       count(*) AS n_updates, sum(bid_flow - ask_flow)::BIGINT AS imbalance
FROM flows
WHERE bid_flow IS NOT NULL
GROUP BY ALL
