WITH moments AS (
    SELECT trade_dt, symbol, exchange, event_tm, arg_max(trade_pr, event_seq_nb) AS trade_pr
    FROM eod_trades
    WHERE trade_pr IS NOT NULL
    GROUP BY ALL
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       t.event_tm AS last_trade_tm,
       t.trade_pr AS last_trade_pr,
       epoch_us(q.event_tm) - epoch_us(t.event_tm) AS trade_age_us
FROM eod_quotes q
ASOF LEFT JOIN moments t USING (trade_dt, symbol, exchange, event_tm)
