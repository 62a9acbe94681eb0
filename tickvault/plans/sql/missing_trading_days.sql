-- Weekdays with bars in a symbol's exchange class but none for the symbol, inside its span.
WITH bar_days AS (
    SELECT DISTINCT simbolo, CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data FROM price_feed WHERE simbolo IS NOT NULL
), valid AS (
    SELECT simbolo, data, CASE WHEN simbolo LIKE '%.SA' THEN '.SA' WHEN simbolo LIKE '%.T' THEN '.T' ELSE 'none' END AS cls FROM bar_days WHERE data IS NOT NULL
), reference_days AS (
    SELECT DISTINCT cls, data FROM valid WHERE isodow(data) NOT IN (6, 7)
), spans AS (
    SELECT simbolo, cls, min(data) AS first_day, max(data) AS last_day FROM valid GROUP BY simbolo, cls
)
SELECT s.simbolo, r.data
FROM spans s JOIN reference_days r ON r.cls = s.cls AND r.data > s.first_day AND r.data < s.last_day
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.simbolo = s.simbolo AND v.data = r.data)
