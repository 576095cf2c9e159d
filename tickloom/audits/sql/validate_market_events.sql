WITH checked AS (
    SELECT *,
           CASE WHEN "partition" = 'T' THEN [trade_pr] ELSE [bid_pr, ask_pr] END AS prices,
           CASE WHEN "partition" = 'T' THEN [] ELSE [bid_size, ask_size] END AS sizes
    FROM common_events
    WHERE "partition" IN ('T', 'Q')
)
SELECT * EXCLUDE (prices, sizes),
       concat_ws(',',
           CASE WHEN trade_dt IS NULL OR event_tm IS NULL OR event_seq_nb IS NULL
                     OR arrival_tm IS NULL OR coalesce(symbol, '') = ''
                     OR coalesce(exchange, '') = '' THEN 'missing_key' END,
           CASE WHEN list_count(prices) < len(prices) OR list_count(sizes) < len(sizes)
                THEN 'missing_value' END,
           CASE WHEN list_min(prices) <= 0 OR NOT isfinite(list_max(prices)) THEN 'bad_price' END,
           CASE WHEN list_min(sizes) <= 0 THEN 'bad_size' END,
           CASE WHEN "partition" = 'Q' AND isfinite(bid_pr) AND isfinite(ask_pr)
                     AND bid_pr > ask_pr THEN 'crossed_quote' END,
           CASE WHEN event_tm::DATE <> trade_dt THEN 'wrong_date' END,
           CASE WHEN arrival_tm < event_tm THEN 'early_arrival' END
       ) AS violations
FROM checked
WHERE violations <> ''
