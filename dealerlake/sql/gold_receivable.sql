-- Reference result of gold receivable in DuckDB SQL.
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
  FROM bronze_customer),
customer_dim AS (SELECT customer_id, max(name) AS name, max(tax_id) AS tax_id FROM silver_customer GROUP BY customer_id),
r AS (WITH b AS (SELECT bukrs, kunnr, belnr, gjahr, buzei, budat, bldat, zfbdt, dmbtr, waers, augbl, augdt,
  '' AS zterm, '' AS xblnr, TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'receivables' AS _source
FROM (SELECT *, row_number() OVER (PARTITION BY bukrs, kunnr, belnr, gjahr, buzei ORDER BY coalesce(trim(augbl, ' ') <> '', false) DESC, nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
    budat DESC NULLS LAST, bldat DESC NULLS LAST, zfbdt DESC NULLS LAST, dmbtr DESC NULLS LAST, waers DESC NULLS LAST, augbl DESC NULLS LAST, augdt DESC NULLS LAST) AS rn FROM ar_items) WHERE rn = 1
),
t AS (SELECT trim(bukrs, ' ') AS company_code, regexp_replace(trim(kunnr, ' '), '^0+', '') AS customer_id, trim(belnr, ' ') AS doc_number,
  trim(gjahr, ' ') AS fiscal_year, trim(buzei, ' ') AS line_item, nullif((CASE WHEN trim(budat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(budat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(budat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(budat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(budat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS posting_date, nullif((CASE WHEN trim(bldat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(bldat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(bldat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(bldat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bldat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS document_date,
  nullif((CASE WHEN trim(zfbdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(zfbdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(zfbdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(zfbdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(zfbdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS due_date, CASE WHEN dmbtr IS NULL OR trim(dmbtr, ' ') = '' THEN CAST(0 AS DECIMAL(15,2)) WHEN regexp_full_match(trim(dmbtr, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(dmbtr, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) WHEN regexp_full_match(trim(dmbtr, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(dmbtr, ' '), '-') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END AS amount, trim(waers, ' ') AS currency, trim(augbl, ' ') AS clearing_doc,
  nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS clearing_date, _loaded_at FROM b)
SELECT company_code, customer_id, doc_number, fiscal_year, line_item, posting_date, document_date, due_date, amount,
  currency, clearing_doc, clearing_date, coalesce(trim(clearing_doc, ' ') <> '', false) AS is_cleared,
  NOT coalesce(trim(clearing_doc, ' ') <> '', false) AND coalesce(due_date < DATE '2025-07-01', false) AS is_overdue,
  CASE WHEN coalesce(trim(clearing_doc, ' ') <> '', false) THEN 'Liquidado' WHEN coalesce(due_date < DATE '2025-07-01', false) THEN 'Atrasado' ELSE 'Aberto' END AS status,
  _loaded_at
FROM t
)
SELECT '11111111-1_1010' AS identification, coalesce(CAST(r.doc_number AS VARCHAR), '') || '_' || coalesce(CAST(r.fiscal_year AS VARCHAR), '') || '_' || coalesce(CAST(r.line_item AS VARCHAR), '') AS id,
  coalesce(CAST(r.doc_number AS VARCHAR), '') AS titlenumber, coalesce(CAST(r.customer_id AS VARCHAR), '') AS clientId, coalesce(CAST(c.name AS VARCHAR), '') AS supplierName,
  coalesce(strftime(r.document_date, '%d-%m-%Y %H:%M:%S'), '') AS issuedAt, coalesce(CAST(r.doc_number AS VARCHAR), '') AS number, coalesce(CAST(r.fiscal_year AS VARCHAR), '') AS serie,
  coalesce(strftime(r.due_date, '%d-%m-%Y %H:%M:%S'), '') AS originalDueAt, coalesce(strftime(r.due_date, '%d-%m-%Y %H:%M:%S'), '') AS extendedDueAt, coalesce(CAST(CAST(round(r.amount, 2) AS DECIMAL(38,2)) AS VARCHAR), '') AS netValue, r.status,
  CASE WHEN r.is_cleared THEN coalesce(strftime(r.clearing_date, '%d-%m-%Y %H:%M:%S'), '') ELSE '' END AS paidAt, '' AS sellers,
  coalesce(strftime(r.posting_date, '%d-%m-%Y %H:%M:%S'), '') AS createdAt, coalesce(strftime(r._loaded_at, '%d-%m-%Y %H:%M:%S'), '') AS updatedAt
FROM r LEFT JOIN customer_dim c ON r.customer_id = c.customer_id
