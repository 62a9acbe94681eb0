-- Symbol-days whose rows are not all equal: the number of distinct value
-- tuples (null equals null, NaN equals NaN), the close of the first delivery
-- (earliest fetch, ties by the least Close, High, Low, Open, Volume, nulls
-- lowest), the close of the current bar, and the hours from the earliest to
-- the latest fetch.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           simbolo, fetched_at,
           struct_pack(o := "Open", h := "High", l := "Low", c := "Close",
                       v := "Volume", d := "Dividends") AS vals,
           CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close",
           "Volume", "Dividends"
    FROM price_feed
), rows AS (
    SELECT * FROM typed WHERE data IS NOT NULL AND simbolo IS NOT NULL
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY data, simbolo
                              ORDER BY fetched_at NULLS FIRST, "Close" NULLS FIRST,
                                       "High" NULLS FIRST, "Low" NULLS FIRST,
                                       "Open" NULLS FIRST, "Volume" NULLS FIRST) AS first_rn,
           row_number() OVER (PARTITION BY data, simbolo
                              ORDER BY fetched_at DESC NULLS LAST, "Close" DESC NULLS LAST,
                                       "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
                                       "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                       "Dividends" DESC NULLS LAST) AS current_rn
    FROM rows
), grouped AS (
    SELECT data, simbolo,
           count(DISTINCT vals) AS versions,
           max(CASE WHEN first_rn = 1 THEN "Close" END) AS first_close,
           max(CASE WHEN current_rn = 1 THEN "Close" END) AS current_close,
           min(fetched_at) AS t0, max(fetched_at) AS t1
    FROM ordered GROUP BY data, simbolo
)
SELECT data, simbolo, versions, first_close, current_close,
       CASE WHEN first_close IS NOT NULL AND current_close IS NOT NULL AND first_close <> 0
            THEN current_close / first_close - 1 END AS close_change,
       (epoch_us(t1) - epoch_us(t0)) / 3600000000.0 AS revised_after_h
FROM grouped WHERE versions > 1
