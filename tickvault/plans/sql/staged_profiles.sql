-- Renamed profile seed columns; the employee count kept only when it is a whole number.
SELECT ticker AS simbolo, "longName" AS nome, country AS pais, industry AS industria,
       sector AS setor,
       CASE WHEN TRY_CAST("fullTimeEmployees" AS DECIMAL(38, 6))
                 = floor(TRY_CAST("fullTimeEmployees" AS DECIMAL(38, 6)))
            THEN TRY_CAST(TRY_CAST("fullTimeEmployees" AS DECIMAL(38, 6)) AS BIGINT) END AS colaboradores
FROM info
