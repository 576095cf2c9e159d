WITH json_sizes AS (
    SELECT line, text FROM {{json_members}} WHERE key = 'size' AND type LIKE '%INT'
), versions AS (
    SELECT *,
           try_cast(regexp_extract(
               if(feed = 'csv', split_part(line, ',', 9), text), '^ *[+-]?\d+ *$'
           ) AS INTEGER) AS sent,
           CASE WHEN sent > 0 THEN sent END AS size
    FROM {{parsed_lines}} LEFT JOIN json_sizes USING (line)
    WHERE well_formed AND rec_type = 'T'
), accepted AS (
    SELECT DISTINCT ON (trade_dt, symbol, exchange, event_tm, event_seq_nb) *
    FROM versions
    ORDER BY arrival_tm DESC, trade_pr DESC, size DESC NULLS LAST
)
SELECT trade_dt, symbol, exchange,
       count(*) AS n_trades,
       count(size) AS n_sized,
       sum(size)::BIGINT AS volume,
       sum(size * trade_pr) / sum(size) AS vwap_pr,
       sum(size) / sum(sum(size)) OVER day AS volume_share,
       sum(sum(size * trade_pr)) OVER day / sum(sum(size)) OVER day AS symbol_vwap_pr
FROM accepted
WHERE isfinite(trade_pr) AND trade_pr > 0
GROUP BY trade_dt, symbol, exchange
WINDOW day AS (PARTITION BY trade_dt, symbol)
