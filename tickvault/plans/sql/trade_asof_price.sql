-- Each trade priced at its symbol's latest bar on or before the trade day.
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
), priced AS (
    SELECT data, simbolo, "Close" FROM bars WHERE "Close" IS NOT NULL
), trades AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo, actions, quantity
    FROM operacoes
)
SELECT t.data, t.simbolo, t.actions, t.quantity, p.data AS bar_day, p."Close",
       CAST(t.data - p.data AS INTEGER) AS stale_days,
       t.quantity * p."Close" + 0.0 AS valor
FROM trades t
ASOF LEFT JOIN priced p ON t.simbolo = p.simbolo AND t.data >= p.data
WHERE t.simbolo IS NOT NULL AND t.data IS NOT NULL
