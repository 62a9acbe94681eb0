-- Calendar-month bars per symbol from current daily bars.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           "Date", simbolo,
           CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close",
           "Volume", "Dividends", fetched_at
    FROM price_feed
), bars AS (
    SELECT * FROM typed
    WHERE data IS NOT NULL AND simbolo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC NULLS LAST, "Close" DESC NULLS LAST,
                                        "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
                                        "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST, "Date" DESC NULLS LAST) = 1
)
SELECT simbolo, CAST(date_trunc('month', data) AS DATE) AS month,
       first("Open" ORDER BY data) FILTER (WHERE "Open" IS NOT NULL) AS "Open",
       max("High") AS "High", min("Low") AS "Low",
       first("Close" ORDER BY data DESC) FILTER (WHERE "Close" IS NOT NULL) AS "Close",
       CAST(sum("Volume") AS BIGINT) AS volume,
       count(*) AS days
FROM bars
GROUP BY simbolo, date_trunc('month', data)
