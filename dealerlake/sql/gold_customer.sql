-- Reference result of gold customer in DuckDB SQL.
WITH bronze_customer AS (
  SELECT k.kunnr AS customer_number, k.name1, k.name2, a.street, a.city1 AS city, k.regio AS region,
    a.post_code1 AS postal_code, k.land1 AS country, a.tel_number, '' AS email, k.stcd1, k.stcd2, k.loevm, k.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'customer' AS _source
  FROM kna1 k LEFT JOIN (SELECT * FROM adrc WHERE trim(nation, ' ') = '') a
    ON k.adrnr = a.addrnumber AND coalesce(trim(k.adrnr, ' ') <> '', false)),
silver_customer AS (
  SELECT regexp_replace(trim(customer_number, ' '), '^0+', '') AS customer_id, trim(concat_ws(' ', trim(name1, ' '), trim(name2, ' ')), ' ') AS name,
    regexp_replace(stcd1, '[^0-9]', '', 'g') AS tax_id, trim(street, ' ') AS street, trim(city, ' ') AS city,
    trim(region, ' ') AS region, trim(postal_code, ' ') AS postal_code,
    CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'CL' ELSE trim(country, ' ') END AS country,
    regexp_replace(tel_number, '[^0-9]', '', 'g') AS phone, lower(trim(email, ' ')) AS email,
    coalesce(trim(loevm, ' ') = 'X', false) AS is_deleted, nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS created_date, _loaded_at
  FROM bronze_customer)
SELECT '11111111-1_1010' AS identification, coalesce(CAST(customer_id AS VARCHAR), '') AS id, coalesce(strftime(created_date, '%d-%m-%Y %H:%M:%S'), '') AS createdAt,
  coalesce(strftime(_loaded_at, '%d-%m-%Y %H:%M:%S'), '') AS updatedAt, coalesce(CAST(name AS VARCHAR), '') AS companyName, coalesce(CAST(tax_id AS VARCHAR), '') AS clientIdentification,
  coalesce(CAST(phone AS VARCHAR), '') AS phones, coalesce(CAST(email AS VARCHAR), '') AS email
FROM silver_customer
