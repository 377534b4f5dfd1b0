-- Reference result of gold order in DuckDB SQL.
WITH so_hdr AS (
  SELECT * FROM (SELECT vbeln, auart, vkorg, vtweg, spart, kunnr, waerk, audat, erdat, aedat, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, auart DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunnr DESC NULLS LAST, waerk DESC NULLS LAST, audat DESC NULLS LAST, erdat DESC NULLS LAST, aedat DESC NULLS LAST) AS rn FROM vbak) WHERE rn = 1),
so_itm AS (
  SELECT * FROM (SELECT vbeln, posnr, matnr, arktx, kwmeng, netwr, abgru, werks, vrkme, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, kwmeng DESC NULLS LAST, netwr DESC NULLS LAST, abgru DESC NULLS LAST, werks DESC NULLS LAST, vrkme DESC NULLS LAST) AS rn FROM vbap) WHERE rn = 1),
so_seller AS (SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln),
bronze_so AS (
  SELECT i.vbeln, i.posnr, h.auart, h.vkorg, h.vtweg, h.spart, h.kunnr, i.matnr, i.arktx, i.kwmeng, i.netwr, h.waerk,
    h.audat, i.abgru, i.werks, coalesce(s.parnr, '') AS parnr, h.erdat, TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'sales_order' AS _source, i.vrkme
  FROM so_itm i JOIN so_hdr h ON i.vbeln = h.vbeln LEFT JOIN so_seller s ON i.vbeln = s.vbeln),
billed AS (SELECT DISTINCT trim(aubel, ' ') AS o, trim(aupos, ' ') AS p FROM vbrp WHERE coalesce(trim(aubel, ' ') <> '', false)),
silver_so AS (
  SELECT regexp_replace(trim(vbeln, ' '), '^0+', '') AS order_id, regexp_replace(trim(posnr, ' '), '^0+', '') AS order_item, trim(auart, ' ') AS order_type, trim(vkorg, ' ') AS sales_org,
    trim(vtweg, ' ') AS dist_channel, trim(spart, ' ') AS division, regexp_replace(trim(kunnr, ' '), '^0+', '') AS customer_id, regexp_replace(trim(matnr, ' '), '^0+', '') AS material_id,
    trim(arktx, ' ') AS description, CASE WHEN kwmeng IS NULL OR trim(kwmeng, ' ') = '' THEN CAST(0 AS DECIMAL(13,3)) WHEN regexp_full_match(trim(kwmeng, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(kwmeng, ' ') AS DECIMAL(38,10)), 3) AS DECIMAL(13,3)) WHEN regexp_full_match(trim(kwmeng, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(kwmeng, ' '), '-') AS DECIMAL(38,10)), 3) AS DECIMAL(13,3)) END AS quantity, trim(vrkme, ' ') AS sales_unit,
    CASE WHEN netwr IS NULL OR trim(netwr, ' ') = '' THEN CAST(0 AS DECIMAL(15,2)) WHEN regexp_full_match(trim(netwr, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(netwr, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) WHEN regexp_full_match(trim(netwr, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(netwr, ' '), '-') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END AS net_value, trim(waerk, ' ') AS currency, nullif((CASE WHEN trim(audat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(audat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(audat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(audat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(audat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS order_date, trim(abgru, ' ') AS rejection_reason,
    trim(werks, ' ') AS plant, regexp_replace(trim(parnr, ' '), '^0+', '') AS seller_id,
    CASE WHEN coalesce(trim(abgru, ' ') <> '', false) THEN '2' WHEN bl.o IS NOT NULL THEN '1' ELSE '0' END AS status,
    nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS created_date, _loaded_at
  FROM bronze_so b LEFT JOIN billed bl ON trim(b.vbeln, ' ') = bl.o AND trim(b.posnr, ' ') = bl.p),
bronze_customer AS (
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
hdr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY coalesce(TRY_CAST(order_item AS DECIMAL(38,0)), CAST('1000000000000000000000000000000' AS DECIMAL(38,0))), order_item, created_date, _loaded_at, order_date, customer_id, seller_id) AS rn FROM silver_so) WHERE rn = 1),
st AS (SELECT order_id, CASE WHEN bool_and(status = '2') THEN '2' WHEN bool_or(status = '1') THEN '1' ELSE '0' END AS status FROM silver_so GROUP BY order_id)
SELECT '11111111-1_1010' AS identification, coalesce(CAST(h.order_id AS VARCHAR), '') AS id, coalesce(strftime(h.created_date, '%d-%m-%Y %H:%M:%S'), '') AS createdAt,
  coalesce(strftime(h._loaded_at, '%d-%m-%Y %H:%M:%S'), '') AS updatedAt, coalesce(strftime(h.order_date, '%d-%m-%Y %H:%M:%S'), '') AS issuedAt, st.status, coalesce(CAST(h.customer_id AS VARCHAR), '') AS clientId,
  coalesce(CAST(c.tax_id AS VARCHAR), '') AS clientIdentification, '11111111-1' AS companyIdentification, coalesce(CAST(h.seller_id AS VARCHAR), '') AS sellers
FROM hdr h JOIN st ON h.order_id = st.order_id LEFT JOIN customer_dim c ON h.customer_id = c.customer_id
