-- Every ledger row with a typed trading day and renamed side and quantity.
SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
       simbolo, actions AS tipo_movimento, quantity AS quantidade
FROM operacoes
