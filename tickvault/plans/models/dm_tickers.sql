WITH bar_days AS (
    SELECT DISTINCT data, simbolo FROM {schema}.stg_tickers
), latest AS (
    SELECT max(b.data) AS data
    FROM bar_days b LEFT SEMI JOIN {schema}.stg_operacoes o ON o.data = b.data AND o.simbolo = b.simbolo
)
SELECT t.data, t.simbolo, t.valor_abertura, t.maior_valor, t.menor_valor, o.quantidade,
       o.quantidade * t.valor_fechamento + 0.0D AS valor,
       CASE WHEN o.tipo_movimento = 'sell' THEN o.quantidade * (t.valor_fechamento - t.valor_abertura) + 0.0D
            ELSE -(o.quantidade * t.valor_fechamento) + 0.0D END AS ganho
FROM {schema}.stg_tickers t JOIN {schema}.stg_operacoes o ON o.data = t.data AND o.simbolo = t.simbolo
WHERE t.data = (SELECT data FROM latest) AND o.data = (SELECT data FROM latest)
