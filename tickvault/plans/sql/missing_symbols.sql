-- Listed symbols with no usable bar (non-null symbol and a valid day), exact match.
WITH usable AS (
    SELECT DISTINCT simbolo FROM price_feed
    WHERE simbolo IS NOT NULL
      AND CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END IS NOT NULL
), listed AS (
    SELECT DISTINCT s AS simbolo
    FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s
          FROM symbol_lines)
    WHERE s <> ''
)
SELECT simbolo FROM listed WHERE simbolo NOT IN (SELECT simbolo FROM usable)
