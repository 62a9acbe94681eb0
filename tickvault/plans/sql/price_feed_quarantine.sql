-- Every landed bar with the first validation rule it breaks (null when clean).
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo, "Open", "High", "Low", "Close", fetched_at FROM price_feed
)
SELECT data, simbolo, "Open", "High", "Low", "Close", fetched_at,
       CASE WHEN simbolo IS NULL OR regexp_replace(simbolo, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '' THEN 'symbol'
            WHEN data IS NULL OR isodow(data) IN (6, 7) THEN 'date'
            WHEN "Open" IS NULL OR "High" IS NULL OR "Low" IS NULL OR "Close" IS NULL
                 OR CAST("Open" AS VARCHAR) LIKE '%nan%' OR CAST("High" AS VARCHAR) LIKE '%nan%' OR CAST("Low" AS VARCHAR) LIKE '%nan%' OR CAST("Close" AS VARCHAR) LIKE '%nan%' THEN 'price_missing'
            WHEN "Open" <= 0 OR "High" <= 0 OR "Low" <= 0 OR "Close" <= 0
                 OR "Low" > least("Open", "Close") OR "High" < greatest("Open", "Close") THEN 'price_range'
       END AS reason
FROM typed
