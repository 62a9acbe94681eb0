-- Per day and side class: priced trades, shares, value and gain.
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
), trades AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           simbolo, actions, quantity
    FROM operacoes
), v AS (
    SELECT b.data, t.actions, t.quantity,
           t.quantity * b."Close" + 0.0 AS valor,
           CASE WHEN t.actions = 'sell' THEN t.quantity * (b."Close" - b."Open") + 0.0
                ELSE -(t.quantity * b."Close") + 0.0 END AS ganho
    FROM bars b JOIN trades t ON b.data = t.data AND b.simbolo = t.simbolo
)
SELECT data, CASE WHEN actions = 'sell' THEN 'sell' ELSE 'buy' END AS side_class,
       count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS quantity, sum(valor) AS valor, sum(ganho) AS ganho
FROM v GROUP BY 1, 2
