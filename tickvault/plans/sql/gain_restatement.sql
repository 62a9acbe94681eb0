-- Value and gain of each day's trades at the first delivered and at the current bars.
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
), first_bars AS (
    SELECT * FROM typed
    WHERE data IS NOT NULL AND simbolo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at NULLS FIRST, "Close" NULLS FIRST,
                                        "High" NULLS FIRST, "Low" NULLS FIRST,
                                        "Open" NULLS FIRST, "Volume" NULLS FIRST,
                                        "Dividends" NULLS FIRST) = 1
), trades AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           simbolo, actions, quantity
    FROM operacoes
), valued AS (
    SELECT t.data,
           t.quantity * f."Close" + 0.0 AS valor_first, t.quantity * b."Close" + 0.0 AS valor_current,
           CASE WHEN t.actions = 'sell' THEN t.quantity * (f."Close" - f."Open") + 0.0
                ELSE -(t.quantity * f."Close") + 0.0 END AS ganho_first,
           CASE WHEN t.actions = 'sell' THEN t.quantity * (b."Close" - b."Open") + 0.0
                ELSE -(t.quantity * b."Close") + 0.0 END AS ganho_current
    FROM trades t JOIN bars b USING (data, simbolo) JOIN first_bars f USING (data, simbolo)
)
SELECT data, count(*) AS trades,
       count(*) FILTER (valor_first IS DISTINCT FROM valor_current OR ganho_first IS DISTINCT FROM ganho_current) AS restated,
       sum(valor_first) AS valor_first, sum(valor_current) AS valor_current,
       sum(ganho_first) AS ganho_first, sum(ganho_current) AS ganho_current
FROM valued GROUP BY data
