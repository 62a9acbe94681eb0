-- Close-to-close return over each symbol's series of current bars with a positive close.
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
), bars AS (
    SELECT * FROM typed
    WHERE data IS NOT NULL AND simbolo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC NULLS LAST, "Close" DESC NULLS LAST,
                                        "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
                                        "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST) = 1
), series AS (
    SELECT data, simbolo, "Close",
           lag("Close") OVER (PARTITION BY simbolo ORDER BY data) AS prev_close
    FROM bars WHERE "Close" > 0
)
SELECT data, simbolo, "Close", prev_close, "Close" / prev_close - 1 AS ret FROM series
