-- Reference result of bronze customer load in DuckDB SQL.
WITH bronze_customer AS (
  SELECT k.kunnr AS customer_number, k.name1, k.name2, a.street, a.city1 AS city, k.regio AS region,
    a.post_code1 AS postal_code, k.land1 AS country, a.tel_number, '' AS email, k.stcd1, k.stcd2, k.loevm, k.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'customer' AS _source
  FROM kna1 k LEFT JOIN (SELECT * FROM adrc WHERE trim(nation, ' ') = '') a
    ON k.adrnr = a.addrnumber AND coalesce(trim(k.adrnr, ' ') <> '', false))
SELECT * FROM bronze_customer
