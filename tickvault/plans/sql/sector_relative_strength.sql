-- Each symbol's return over the year to 2024-12-31 against the mean of its sector.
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
), ends AS (
    SELECT simbolo, min(data) AS first_day, max(data) AS last_day,
           CASE WHEN count(*) > 1 THEN arg_max("Close", data) / arg_min("Close", data) - 1 END AS ret
    FROM bars
    WHERE "Close" > 0 AND data > DATE '2023-12-31' AND data <= DATE '2024-12-31'
    GROUP BY simbolo
), named AS (
    SELECT e.*, coalesce((SELECT max(sector) FROM info WHERE ticker = e.simbolo AND sector <> 'N/A'), 'Unknown') AS setor
    FROM ends e
), compared AS (
    SELECT *, count(ret) OVER (PARTITION BY setor) AS symbols,
           CASE WHEN setor <> 'Unknown' THEN avg(ret) OVER (PARTITION BY setor) END AS sector_ret
    FROM named
)
SELECT simbolo, setor, first_day, last_day, ret, symbols, sector_ret, ret - sector_ret AS relative
FROM compared
