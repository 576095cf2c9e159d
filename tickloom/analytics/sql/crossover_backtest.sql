WITH quotes AS {{two_sided_quotes}}, executed AS (
    SELECT trade_dt, symbol, quote_nb, false AS is_closing,
           arg_max(if(direction = 'up', 1, -1), event_tm) AS position
    FROM (
        SELECT s.trade_dt, s.symbol, s.event_tm, direction, min(quote_nb) AS quote_nb
        FROM {{moving_average_crossovers}} s
        JOIN quotes q ON (q.trade_dt, q.symbol) = (s.trade_dt, s.symbol) AND q.event_tm > s.event_tm
        GROUP BY ALL
    )
    GROUP BY trade_dt, symbol, quote_nb
    UNION ALL
    SELECT trade_dt, symbol, max(quote_nb), true, 0 FROM quotes GROUP BY trade_dt, symbol
), fills AS (
    SELECT *,
           position - lag(position, 1, 0) OVER (
               PARTITION BY trade_dt, symbol ORDER BY quote_nb, is_closing
           ) AS bought
    FROM executed
    QUALIFY bought <> 0
), days AS (
    SELECT trade_dt, symbol,
           count(*) AS n_fills,
           sum(abs(bought))::BIGINT AS shares_traded,
           sum(-bought * if(bought > 0, ask_pr, bid_pr)) AS net_pnl,
           sum(abs(bought) * (ask_pr - bid_pr) / 2) AS spread_cost
    FROM fills JOIN quotes USING (trade_dt, symbol, quote_nb)
    GROUP BY ALL
)
SELECT *, sum(net_pnl) OVER (PARTITION BY symbol ORDER BY trade_dt) AS cumulative_pnl FROM days
