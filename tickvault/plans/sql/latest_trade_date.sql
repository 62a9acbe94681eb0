-- The greatest day on which a trade meets a current bar of a listed symbol.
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
                                        "Dividends" DESC NULLS LAST) = 1
), listed AS (
    SELECT DISTINCT s AS simbolo
    FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s
          FROM symbol_lines)
    WHERE s <> ''
), trades AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           simbolo, actions, quantity
    FROM operacoes
)
SELECT max(b.data) AS max_date
FROM bars b JOIN trades t ON b.data = t.data AND b.simbolo = t.simbolo
WHERE b.simbolo IN (SELECT simbolo FROM listed)
