-- One row per print id: the earliest-received copy and the number of copies.
SELECT tick_id, simbolo, ts, price, size, received_at, copies
FROM (SELECT *, count(*) OVER (PARTITION BY tick_id) AS copies,
             row_number() OVER (PARTITION BY tick_id ORDER BY received_at) AS rn
      FROM price_ticks)
WHERE rn = 1
