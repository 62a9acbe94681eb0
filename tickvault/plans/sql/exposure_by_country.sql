-- Latest-day mart value and gain by company country.
WITH listed AS (
    SELECT DISTINCT s AS simbolo
    FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s
          FROM symbol_lines)
    WHERE s <> ''
), typed AS (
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
    WHERE data IS NOT NULL AND simbolo IN (SELECT simbolo FROM listed)
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC NULLS LAST, "Close" DESC NULLS LAST,
                                        "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
                                        "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST) = 1
), trades AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           simbolo, actions, quantity
    FROM operacoes
), joined AS (
    SELECT b.*, t.actions, t.quantity
    FROM bars b JOIN trades t ON b.data = t.data AND b.simbolo = t.simbolo
)
, mart AS (
SELECT data, simbolo, "Open" AS valor_abertura, "High" AS maior_valor, "Low" AS menor_valor,
       quantity AS quantidade, quantity * "Close" + 0.0 AS valor,
       CASE WHEN actions = 'sell' THEN quantity * ("Close" - "Open") + 0.0
            ELSE -(quantity * "Close") + 0.0 END AS ganho
FROM joined
WHERE data = (SELECT max(data) FROM joined)
), country AS (
    SELECT ticker, max(country) AS country FROM info GROUP BY ticker
)
SELECT CASE WHEN c.country IS NULL OR c.country = 'N/A' THEN 'Unknown' ELSE c.country END AS pais,
       count(*) AS trades, coalesce(sum(m.valor), 0.0) AS valor, coalesce(sum(m.ganho), 0.0) AS ganho
FROM mart m LEFT JOIN country c ON c.ticker = m.simbolo
GROUP BY 1
