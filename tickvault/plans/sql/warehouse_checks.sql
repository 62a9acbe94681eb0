-- Failures of each rule over the staged feed, ledger and profile seed.
WITH prices AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo
    FROM price_feed
), trades AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo, actions
    FROM operacoes
), repeated AS (
    SELECT count(*) AS n FROM prices WHERE data IS NOT NULL AND simbolo IS NOT NULL
    GROUP BY data, simbolo HAVING count(*) > 1
)
SELECT 'stg_tickers' AS model, 'not_null' AS rule, count(*) AS failures FROM prices WHERE data IS NULL OR simbolo IS NULL
UNION ALL SELECT 'stg_tickers', 'unique', coalesce(sum(n), 0)::BIGINT FROM repeated
UNION ALL SELECT 'stg_info', 'unique', coalesce(sum(n), 0)::BIGINT
          FROM (SELECT count(*) AS n FROM info WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)
UNION ALL SELECT 'stg_operacoes', 'not_null', count(*) FROM trades WHERE data IS NULL OR simbolo IS NULL
UNION ALL SELECT 'stg_operacoes', 'accepted_values', count(*) FROM trades
          WHERE actions IS NULL OR actions NOT IN ('buy', 'sell')
UNION ALL SELECT 'stg_operacoes', 'has_price', count(*) FROM trades t WHERE data IS NOT NULL AND simbolo IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM prices p WHERE p.data = t.data AND p.simbolo = t.simbolo)
UNION ALL SELECT 'stg_operacoes', 'has_profile', count(*) FROM trades t WHERE simbolo IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM info i WHERE i.ticker = t.simbolo)
