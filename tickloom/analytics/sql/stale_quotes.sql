WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY trade_dt, symbol ORDER BY event_tm, event_seq_nb, exchange
           ) AS quote_nb,
           count(*) OVER (PARTITION BY trade_dt, symbol) AS last_nb,
           max(event_tm) OVER (PARTITION BY trade_dt, symbol) AS last_tm
    FROM eod_quotes
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, ask_pr,
       lead(event_tm) OVER venue AS replaced_tm,
       coalesce(lead(quote_nb) OVER venue - 1, last_nb) - quote_nb AS other_quotes
FROM numbered
WINDOW venue AS (PARTITION BY trade_dt, symbol, exchange ORDER BY quote_nb)
QUALIFY coalesce(replaced_tm, last_tm) > event_tm + INTERVAL 5 MINUTE AND other_quotes >= 50
