SELECT ticker AS simbolo,
       longName AS nome,
       country AS pais,
       industry AS industria,
       sector AS setor,
       CASE WHEN employees = floor(employees) THEN try_cast(employees AS bigint) END AS colaboradores
FROM (SELECT *, try_cast(fullTimeEmployees AS decimal(38, 6)) AS employees FROM {schema}.info)
