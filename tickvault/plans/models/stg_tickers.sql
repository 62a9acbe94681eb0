SELECT CASE WHEN substring(`Date`, 1, 10) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
            THEN try_cast(substring(`Date`, 1, 10) AS date) END AS data,
       nanvl(`Open`, CAST(NULL AS double)) AS valor_abertura,
       nanvl(`High`, CAST(NULL AS double)) AS maior_valor,
       nanvl(`Low`, CAST(NULL AS double)) AS menor_valor,
       nanvl(`Close`, CAST(NULL AS double)) AS valor_fechamento,
       simbolo
FROM {schema}.tickers
