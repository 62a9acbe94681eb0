-- One current bar per trading day and symbol: latest fetch wins, ties by the
-- greatest Close, High, Low, Open, Volume (nulls lowest); NaN prices are null.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           simbolo,
           CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close",
           "Volume", "Dividends", fetched_at
    FROM price_feed
), ranked AS (
    SELECT *,
           row_number() OVER w AS rn,
           count(*) OVER (PARTITION BY data, simbolo) AS versions
    FROM typed
    WHERE data IS NOT NULL AND simbolo IS NOT NULL
    WINDOW w AS (PARTITION BY data, simbolo
                 ORDER BY fetched_at DESC NULLS LAST, "Close" DESC NULLS LAST, "High" DESC NULLS LAST,
                          "Low" DESC NULLS LAST, "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST)
)
SELECT data, simbolo, "Open", "High", "Low", "Close", "Volume", "Dividends", fetched_at, versions
FROM ranked WHERE rn = 1
