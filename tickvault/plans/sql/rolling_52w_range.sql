-- One-year high and low as of each symbol's last close, and the close's place in that range.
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
), last_bar AS (
    SELECT simbolo, data AS last_day, "Close" AS last_close FROM bars
    WHERE "Close" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY simbolo ORDER BY data DESC) = 1
), ranged AS (
    SELECT l.simbolo, l.last_day, l.last_close, max(b."High") AS high_52w, min(b."Low") AS low_52w
    FROM last_bar l JOIN bars b ON b.simbolo = l.simbolo
     AND b.data > l.last_day - INTERVAL 12 MONTH AND b.data <= l.last_day
    GROUP BY l.simbolo, l.last_day, l.last_close
)
SELECT simbolo, last_day, last_close, high_52w, low_52w,
       CASE WHEN high_52w IS NULL OR low_52w IS NULL OR high_52w = low_52w THEN NULL
            ELSE (last_close - low_52w) / (high_52w - low_52w) END AS position
FROM ranged
