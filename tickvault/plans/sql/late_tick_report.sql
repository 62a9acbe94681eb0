-- Per symbol and exchange-local day: distinct prints, those later than 60 s, worst delay.
WITH prints AS (
    SELECT * FROM price_ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at) = 1
), timed AS (
    SELECT simbolo, CAST(timezone('UTC', ts) + to_seconds(CASE WHEN simbolo LIKE '%.SA' THEN -3 * 3600 WHEN simbolo LIKE '%.T' THEN 9 * 3600 ELSE -5 * 3600 END) AS DATE) AS day,
           epoch_us(received_at) - epoch_us(ts) AS delay_us
    FROM prints
)
SELECT simbolo, day, count(*) AS prints,
       count(*) FILTER (WHERE delay_us > 60 * 1000000) AS late,
       CAST(trunc(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_s
FROM timed
GROUP BY simbolo, day
