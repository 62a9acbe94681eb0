-- Trade value and gain over all days by sector and industry of the symbol's profile.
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
)
, valued AS (
SELECT b.data, b.simbolo, b."Open" AS valor_abertura, b."High" AS maior_valor, b."Low" AS menor_valor,
       b."Close" AS valor_fechamento, t.actions AS tipo_movimento, t.quantity AS quantidade,
       t.quantity * b."Close" + 0.0 AS valor,
       CASE WHEN t.actions = 'sell' THEN t.quantity * (b."Close" - b."Open") + 0.0
            ELSE -(t.quantity * b."Close") + 0.0 END AS ganho
FROM bars b JOIN trades t ON b.data = t.data AND b.simbolo = t.simbolo
), profile AS (
    SELECT ticker, sector, industry FROM info
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY sector DESC NULLS LAST,
                                                          industry DESC NULLS LAST) = 1
), labelled AS (
    SELECT v.valor, v.ganho,
           CASE WHEN p.sector IS NULL OR p.sector = 'N/A' OR p.industry IS NULL
                     OR p.industry = 'N/A' THEN 'Unknown' ELSE p.sector END AS setor,
           CASE WHEN p.sector IS NULL OR p.sector = 'N/A' OR p.industry IS NULL
                     OR p.industry = 'N/A' THEN 'Unknown' ELSE p.industry END AS industria
    FROM valued v LEFT JOIN profile p ON p.ticker = v.simbolo
)
SELECT setor, industria, count(*) AS trades, coalesce(sum(valor), 0.0) AS valor,
       coalesce(sum(ganho), 0.0) AS ganho
FROM labelled GROUP BY setor, industria
