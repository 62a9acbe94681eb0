-- Prints more than 10% from their symbol-day lower median, and non-positive prints.
WITH prints AS (
    SELECT * FROM price_ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1
), usable AS (
    SELECT tick_id, simbolo, price,
           CAST(timezone('UTC', ts) + to_seconds(CASE WHEN simbolo LIKE '%.SA' THEN -3 * 3600 WHEN simbolo LIKE '%.T' THEN 9 * 3600 ELSE -5 * 3600 END) AS DATE) AS day
    FROM prints WHERE price IS NOT NULL AND CAST(price AS VARCHAR) NOT LIKE '%nan%'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY simbolo, day ORDER BY price) AS rn,
           count(*) OVER (PARTITION BY simbolo, day) AS n
    FROM usable
), medians AS (
    SELECT simbolo, day, price AS m FROM ranked WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT u.tick_id, u.simbolo, u.day, u.price, m.m AS median,
       CASE WHEN m.m = 0 THEN NULL ELSE u.price / m.m - 1 END AS deviation
FROM usable u JOIN medians m ON u.simbolo = m.simbolo AND u.day = m.day
WHERE (m.m > 0 AND abs(u.price / m.m - 1) > 0.10) OR u.price <= 0
