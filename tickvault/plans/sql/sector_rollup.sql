-- Companies and employees by country, sector and industry, with subtotals and a grand total.
WITH staged AS (
    SELECT ticker AS simbolo, "longName" AS nome, country AS pais, sector AS setor,
           industry AS industria,
           CASE WHEN TRY_CAST("fullTimeEmployees" AS DECIMAL(38, 6))
                     = floor(TRY_CAST("fullTimeEmployees" AS DECIMAL(38, 6)))
                THEN TRY_CAST(TRY_CAST("fullTimeEmployees" AS DECIMAL(38, 6)) AS BIGINT) END AS colaboradores
    FROM info
), one AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY simbolo ORDER BY colaboradores DESC NULLS LAST,
                                                           nome DESC NULLS LAST) = 1
)
SELECT pais, setor, industria,
       CAST(CASE grouping(pais, setor, industria) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       count(*) AS companies, CAST(sum(colaboradores) AS BIGINT) AS employees
FROM one
GROUP BY GROUPING SETS ((pais, setor, industria), (pais, setor), (pais), ())
