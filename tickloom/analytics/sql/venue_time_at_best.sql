WITH spans AS (
    SELECT trade_dt, symbol, epoch_us(max(event_tm)) - epoch_us(min(event_tm)) AS span_us
    FROM eod_quotes
    GROUP BY ALL
)
SELECT trade_dt, symbol, exchange,
       coalesce(sum(length_us) FILTER (bid_pr = best_bid_pr), 0)::BIGINT AS best_bid_us,
       coalesce(sum(length_us) FILTER (ask_pr = best_ask_pr), 0)::BIGINT AS best_ask_us,
       span_us
FROM (SELECT *, epoch_us(next_tm) - epoch_us(event_tm) AS length_us FROM {{standing_quotes}})
JOIN spans USING (trade_dt, symbol)
GROUP BY ALL
