-- Daily bars, with those that the provider skipped or left without prices taken from prints.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo, fetched_at, "Volume", "Dividends",
           CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close"
    FROM price_feed
), feed AS (
    SELECT * FROM typed WHERE data IS NOT NULL AND simbolo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC, "Close" DESC NULLS LAST, "High" DESC NULLS LAST,
                                        "Low" DESC NULLS LAST, "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST) = 1
), prints AS (
    SELECT DISTINCT tick_id, simbolo, ts, price, size,
           CAST(ts + CASE WHEN simbolo LIKE '%.SA' THEN -INTERVAL 3 HOUR WHEN simbolo LIKE '%.T' THEN INTERVAL 9 HOUR
                          ELSE -INTERVAL 5 HOUR END AS DATE) AS data
    FROM price_ticks WHERE price > 0 AND NOT isnan(price)
), ticks AS (
    SELECT data, simbolo, arg_min(price, (ts, tick_id)) AS "Open", max(price) AS "High", min(price) AS "Low",
           arg_max(price, (ts, tick_id)) AS "Close", CAST(sum(size) AS BIGINT) AS volume
    FROM prints GROUP BY ALL
), both_sides AS (
    SELECT coalesce(f.data, t.data) AS data, coalesce(f.simbolo, t.simbolo) AS simbolo, f, t,
           t.data IS NULL OR (f."Open" IS NOT NULL AND f."High" IS NOT NULL
                              AND f."Low" IS NOT NULL AND f."Close" IS NOT NULL) AS from_feed
    FROM feed f FULL JOIN ticks t ON t.data = f.data AND t.simbolo = f.simbolo
)
SELECT data, simbolo, CASE WHEN from_feed THEN f."Open" ELSE t."Open" END AS "Open",
       CASE WHEN from_feed THEN f."High" ELSE t."High" END AS "High",
       CASE WHEN from_feed THEN f."Low" ELSE t."Low" END AS "Low",
       CASE WHEN from_feed THEN f."Close" ELSE t."Close" END AS "Close",
       CASE WHEN from_feed THEN f."Volume" ELSE t.volume END AS volume,
       CASE WHEN from_feed THEN 'feed' ELSE 'ticks' END AS source
FROM both_sides
