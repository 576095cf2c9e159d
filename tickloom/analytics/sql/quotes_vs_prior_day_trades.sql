SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
       count(trade_pr) AS prior_trades,
       CASE WHEN isfinite(bid_pr) THEN count(*) FILTER (trade_pr < bid_pr) END AS trades_below_bid,
       CASE WHEN isfinite(ask_pr) THEN count(*) FILTER (trade_pr > ask_pr) END AS trades_above_ask
FROM eod_quotes q
JOIN {{prior_days}} d USING (trade_dt)
LEFT JOIN (SELECT * FROM eod_trades WHERE isfinite(trade_pr)) t
    ON t.trade_dt = d.prior_dt AND t.symbol = q.symbol AND t.exchange = q.exchange
GROUP BY q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, bid_pr, ask_pr
