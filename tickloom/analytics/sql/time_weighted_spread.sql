WITH timed AS (
    SELECT *,
           epoch_us(lead(event_tm) OVER (
               PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, event_seq_nb
           )) - epoch_us(event_tm) AS us,
           isfinite(bid_pr) AND isfinite(ask_pr) AND 0 < bid_pr AND bid_pr <= ask_pr
               AND bid_size > 0 AND ask_size > 0 AND us > 0 AS counts
    FROM eod_quotes
), weighted AS (
    SELECT trade_dt, symbol, exchange,
           sum(us)::BIGINT AS sound_us,
           weighted_avg(ask_pr - bid_pr, us) AS avg_spread,
           weighted_avg(20000 * (ask_pr - bid_pr) / (ask_pr + bid_pr), us) AS avg_spread_bps,
           weighted_avg(bid_size::DOUBLE + ask_size, us) AS avg_depth
    FROM timed
    WHERE counts
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(sound_us, 0) AS sound_us)
FROM (SELECT DISTINCT trade_dt, symbol, exchange FROM eod_quotes)
LEFT JOIN weighted USING (trade_dt, symbol, exchange)
