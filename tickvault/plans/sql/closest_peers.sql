-- The five symbols whose daily returns correlate most with each symbol's own.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo, fetched_at, "Volume", "Dividends",
           CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close"
    FROM price_feed
), chosen AS (
    SELECT * FROM typed WHERE data IS NOT NULL AND simbolo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC, "Close" DESC NULLS LAST, "High" DESC NULLS LAST,
                                        "Low" DESC NULLS LAST, "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST) = 1
), bars AS (
    SELECT data, simbolo, "Close" FROM chosen WHERE "Close" > 0
), returns AS (
    SELECT simbolo, data, "Close" / lag("Close") OVER (PARTITION BY simbolo ORDER BY data) - 1 AS ret FROM bars
), pairs AS (
    SELECT a.simbolo, b.simbolo AS peer, round(corr(a.ret, b.ret), 9) AS corr, count(*) AS days
    FROM returns a JOIN returns b ON b.data = a.data AND b.simbolo <> a.simbolo
    WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)
SELECT simbolo, CAST(row_number() OVER (PARTITION BY simbolo ORDER BY corr DESC, peer) AS INT) AS rank, peer, corr, days
FROM pairs
QUALIFY rank <= 5
