SELECT CASE WHEN substring(`Date`, 1, 10) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
            THEN try_cast(substring(`Date`, 1, 10) AS date) END AS data,
       simbolo,
       actions AS tipo_movimento,
       CAST(quantity AS int) AS quantidade
FROM {schema}.operacoes
