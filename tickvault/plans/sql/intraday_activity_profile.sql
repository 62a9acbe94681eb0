-- Share of prints and shares per half-hour of local time, per exchange class.
WITH prints AS (
    SELECT * FROM price_ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1
), local AS (
    SELECT CASE WHEN simbolo LIKE '%.SA' THEN '.SA' WHEN simbolo LIKE '%.T' THEN '.T' ELSE 'none' END AS exchange, size,
           timezone('UTC', ts) + to_seconds(CASE WHEN simbolo LIKE '%.SA' THEN -3 * 3600 WHEN simbolo LIKE '%.T' THEN 9 * 3600 ELSE -5 * 3600 END) AS lt
    FROM prints
), buckets AS (
    SELECT exchange, size,
           lpad(CAST(hour(lt) AS VARCHAR), 2, '0') || ':' ||
           CASE WHEN minute(lt) < 30 THEN '00' ELSE '30' END AS bucket
    FROM local
)
SELECT exchange, bucket, count(*) AS prints, CAST(sum(size) AS BIGINT) AS shares,
       count(*) / sum(count(*)) OVER (PARTITION BY exchange) AS share_of_prints
FROM buckets GROUP BY exchange, bucket
