WITH RECURSIVE peers AS MATERIALIZED (
    SELECT symbol, peer_symbol FROM {{most_correlated_symbols}} WHERE peer_rank <= 3
), links AS MATERIALIZED (
    SELECT a.* FROM peers a JOIN peers b ON b.symbol = a.peer_symbol AND b.peer_symbol = a.symbol
), reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM {{return_series}}
    UNION
    SELECT reached.symbol, links.peer_symbol FROM reached JOIN links ON links.symbol = reached.other
)
SELECT symbol,
       min(other) AS group_symbol,
       count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS n_links
FROM reached
GROUP BY symbol
