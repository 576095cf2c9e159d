SELECT exchange,
       date_trunc('hour', arrival_tm) AS hour_start,
       count(*) FILTER ("partition" = 'T') AS n_trades,
       count(*) FILTER ("partition" = 'Q') AS n_quotes,
       count(*) FILTER (
           trade_dt IS NULL OR symbol IS NULL OR event_tm IS NULL OR event_seq_nb IS NULL
       ) AS n_incomplete,
       count(*) FILTER (trade_dt < arrival_tm::DATE) AS n_backdated,
       max(epoch_us(arrival_tm) - epoch_us(event_tm)) AS max_delay_us
FROM common_events
WHERE "partition" IN ('T', 'Q') AND exchange IS NOT NULL AND arrival_tm IS NOT NULL
GROUP BY ALL
