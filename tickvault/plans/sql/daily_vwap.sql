-- Volume-weighted average price per symbol and exchange-local day, each print id once.
WITH p AS (
    SELECT DISTINCT ON (tick_id) tick_id, simbolo, ts, price, size
    FROM price_ticks
    WHERE price > 0 AND CAST(price AS VARCHAR) NOT LIKE '%nan%' AND size > 0
), d AS (
    SELECT simbolo, price, size,
           CAST(to_timestamp(epoch(ts) + CASE WHEN simbolo LIKE '%.SA' THEN -3 * 3600
                                              WHEN simbolo LIKE '%.T' THEN 9 * 3600
                                              ELSE -5 * 3600 END) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM p
)
SELECT simbolo, day, CAST(sum(size) AS BIGINT) AS shares, sum(price * size) AS notional,
       sum(price * size) / sum(size) AS vwap
FROM d GROUP BY simbolo, day
