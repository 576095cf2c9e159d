WITH series AS {{return_series}},
pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol, corr(a.value, b.value) AS correlation
    FROM series a JOIN series b USING (trade_dt, period_start)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
)
SELECT symbol,
       (row_number() OVER (
           PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer_symbol
       ))::INTEGER AS peer_rank,
       peer_symbol, correlation
FROM pairs
QUALIFY peer_rank <= 5
