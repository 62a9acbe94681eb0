-- Bars restated to the shares and dividends of the symbol's last bar.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, *
    FROM price_feed
), bars AS (
    SELECT data, simbolo, CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close", "Volume", "Dividends", fetched_at
    FROM typed WHERE data IS NOT NULL AND simbolo IS NOT NULL
), chosen AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC, "Close" DESC NULLS LAST, "High" DESC NULLS LAST,
                                        "Low" DESC NULLS LAST, "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST) = 1
), series AS (
    SELECT *, lag(data) OVER w AS before, lag("Close") OVER w AS close_before,
           max(data) OVER (PARTITION BY simbolo) AS last_day
    FROM chosen WHERE "Close" > 0
    WINDOW w AS (PARTITION BY simbolo ORDER BY data)
), split_days AS (
    SELECT simbolo, TRY_CAST(substr("Date", 1, 10) AS DATE) AS day, ratio
    FROM split_feed WHERE simbolo IS NOT NULL AND TRY_CAST(substr("Date", 1, 10) AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY simbolo, day ORDER BY fetched_at DESC, split_id DESC) = 1
), splits AS (
    SELECT * FROM split_days WHERE ratio > 0 AND isfinite(ratio)
), to_last AS (
    SELECT b.simbolo, b.data, product(s.ratio) AS r
    FROM series b JOIN splits s ON s.simbolo = b.simbolo AND s.day > b.data AND s.day <= b.last_day
    GROUP BY ALL
), since_before AS (
    SELECT b.simbolo, b.data, product(s.ratio) AS r
    FROM series b JOIN splits s ON s.simbolo = b.simbolo AND s.day > b.before AND s.day <= b.data
    GROUP BY ALL
), terms AS (
    SELECT b.*, 1 / coalesce(t.r, 1.0) AS split_factor,
           CASE WHEN b."Dividends" > 0 AND isfinite(b."Dividends") AND before IS NOT NULL
                THEN 1 - b."Dividends" * coalesce(p.r, 1.0) / close_before END AS term
    FROM series b LEFT JOIN to_last t USING (simbolo, data) LEFT JOIN since_before p USING (simbolo, data)
), factors AS (
    SELECT *, coalesce(product(CASE WHEN term > 0 THEN term ELSE 1.0 END) OVER (
        PARTITION BY simbolo ORDER BY data ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS dividend_factor
    FROM terms
)
SELECT data, simbolo, "Open" * split_factor * dividend_factor AS "Open",
       "High" * split_factor * dividend_factor AS "High", "Low" * split_factor * dividend_factor AS "Low",
       "Close" * split_factor * dividend_factor AS "Close", "Volume" / split_factor AS "Volume",
       split_factor, dividend_factor
FROM factors
