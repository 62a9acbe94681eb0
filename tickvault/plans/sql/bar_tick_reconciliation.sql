-- Provider bars against bars rolled up from prints, per symbol and day.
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
), tick_bars AS (
SELECT * FROM (
WITH prints AS (
    SELECT * FROM price_ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1
), usable AS (
    SELECT *, CAST(timezone('UTC', ts) + to_seconds(CASE WHEN simbolo LIKE '%.SA' THEN -3 * 3600 WHEN simbolo LIKE '%.T' THEN 9 * 3600 ELSE -5 * 3600 END) AS DATE) AS day,
           CASE WHEN simbolo LIKE '%.SA' THEN '-03:00' WHEN simbolo LIKE '%.T' THEN '+09:00' ELSE '-05:00' END AS off
    FROM prints
    WHERE price IS NOT NULL AND CAST(price AS VARCHAR) NOT LIKE '%nan%' AND price > 0
)
SELECT strftime(day, '%Y-%m-%d') || ' 00:00:00' || any_value(off) AS "Date",
       simbolo, day,
       first(price ORDER BY ts, tick_id) AS "Open",
       max(price) AS "High", min(price) AS "Low",
       first(price ORDER BY ts DESC, tick_id DESC) AS "Close",
       CAST(sum(size) AS BIGINT) AS volume,
       count(DISTINCT tick_id) AS prints
FROM usable
GROUP BY simbolo, day
)
)
SELECT coalesce(f.simbolo, t.simbolo) AS simbolo, coalesce(f.data, t.day) AS day,
       f."Close" AS feed_close, t."Close" AS tick_close, f."High" AS feed_high,
       t."High" AS tick_high, f."Low" AS feed_low, t."Low" AS tick_low,
       CASE WHEN t.simbolo IS NULL THEN 'feed_only'
            WHEN f.simbolo IS NULL THEN 'ticks_only'
            WHEN f."High" IS NULL OR t."High" IS NULL OR f."Low" IS NULL OR t."Low" IS NULL
                 OR t."High" > f."High" * 1.05 OR t."Low" < f."Low" * 0.95 THEN 'mismatch'
            ELSE 'ok' END AS status
FROM bars f FULL OUTER JOIN tick_bars t ON f.simbolo = t.simbolo AND f.data = t.day
