-- with: file_lines, typed_lines, rejected, strict_series as series, rolling, basic_flags, basic_walk, basic_results
WITH accepted AS (
    SELECT file_name, coalesce(bars, 0) AS bars, coalesce(buys, 0) AS buys, coalesce(sells, 0) AS sells,
        coalesce(net_profit, 0) AS net_profit
    FROM bar_files ANTI JOIN rejected USING (file_name) LEFT JOIN basic_results ON id = file_name
    WHERE suffix(lower(file_name), '.csv')
)
SELECT file_name, split_part(file_name, '_', 1) AS ticker, if(bars IS NULL, 'rejected', 'ok') AS status,
    bars, buys, sells, net_profit
FROM (FROM accepted UNION ALL BY NAME FROM rejected)
UNION ALL
SELECT 'TOTAL', NULL, 'total', coalesce(sum(bars), 0)::BIGINT, coalesce(sum(buys), 0)::BIGINT,
    coalesce(sum(sells), 0)::BIGINT, coalesce(sum(net_profit), 0)
FROM accepted
