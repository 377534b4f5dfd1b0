-- Reference result of grain check in DuckDB SQL.
WITH bronze_customer AS (
  SELECT k.kunnr AS customer_number, k.name1, k.name2, a.street, a.city1 AS city, k.regio AS region,
    a.post_code1 AS postal_code, k.land1 AS country, a.tel_number, '' AS email, k.stcd1, k.stcd2, k.loevm, k.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'customer' AS _source
  FROM kna1 k LEFT JOIN (SELECT * FROM adrc WHERE trim(nation, ' ') = '') a
    ON k.adrnr = a.addrnumber AND coalesce(trim(k.adrnr, ' ') <> '', false))
SELECT 'kna1' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(kunnr, '') AS key_value FROM kna1 t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'customer_extract' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(customer_number, '') AS key_value FROM bronze_customer t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'vbak' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(vbeln, '') AS key_value FROM vbak t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'vbap' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(vbeln, '') || '|' || coalesce(posnr, '') AS key_value FROM vbap t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'vbrk' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(vbeln, '') AS key_value FROM vbrk t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'vbrp' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(vbeln, '') || '|' || coalesce(posnr, '') AS key_value FROM vbrp t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'equi' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(equnr, '') AS key_value FROM equi t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'equi_batch' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(charge, '') || '|' || coalesce(swerk, '') AS key_value FROM equi t WHERE coalesce(trim(charge, ' ') <> '', false)) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
UNION ALL
SELECT 'ar_items' AS input_name, key_value, sum(n) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS n FROM (SELECT t.*, coalesce(bukrs, '') || '|' || coalesce(kunnr, '') || '|' || coalesce(belnr, '') || '|' || coalesce(gjahr, '') || '|' || coalesce(buzei, '') AS key_value FROM ar_items t ) GROUP BY ALL) g
GROUP BY key_value HAVING sum(n) > 1
