-- Largest fall of each symbol's close from its running peak, with peak and trough days.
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
), series AS (
    SELECT data, simbolo, "Close",
           max("Close") OVER (PARTITION BY simbolo ORDER BY data
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM bars WHERE "Close" > 0
), dd AS (
    SELECT *, "Close" / peak - 1 AS drawdown FROM series
), worst AS (
    SELECT simbolo, min(drawdown) AS mdd FROM dd GROUP BY simbolo
), trough AS (
    SELECT d.simbolo, w.mdd, min(d.data) AS trough_day
    FROM dd d JOIN worst w ON d.simbolo = w.simbolo AND d.drawdown = w.mdd
    GROUP BY d.simbolo, w.mdd
)
SELECT t.simbolo, t.mdd + 0.0 AS mdd,
       (SELECT max(d.data) FROM dd d
        WHERE d.simbolo = t.simbolo AND d.data <= t.trough_day
          AND d."Close" = (SELECT p.peak FROM dd p WHERE p.simbolo = t.simbolo
                           AND p.data = t.trough_day)) AS peak_day,
       t.trough_day
FROM trough t
