-- Reference result of census reconciliation in DuckDB SQL.
WITH silver_billing_rows AS (
WITH bill_hdr AS (
  SELECT * FROM (
    SELECT vbeln, fkart, fkdat, vkorg, vtweg, spart, kunag, kunrg, netwr, waerk, bukrs, vbtyp, rfbsk, fksto, sfakn, erdat, aedat, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
      coalesce(trim(fksto, ' ') = 'X', false) DESC, fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, erdat DESC NULLS LAST, aedat DESC NULLS LAST) AS rn
    FROM vbrk ) WHERE rn = 1),
bill_itm AS (
  SELECT * FROM (
    SELECT vbeln, posnr, matnr, arktx, fkimg, vrkme, netwr, mwsbp, werks, matkl, pstyv, aubel, charg, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, fkimg DESC NULLS LAST, vrkme DESC NULLS LAST, netwr DESC NULLS LAST, mwsbp DESC NULLS LAST, werks DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, aubel DESC NULLS LAST, charg DESC NULLS LAST) AS rn
    FROM vbrp) WHERE rn = 1),
bill_seller AS (
  SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln),
bronze_billing AS (
  SELECT i.vbeln, i.posnr, h.fkart, h.fkdat, h.vkorg, h.vtweg, h.spart, h.kunag, h.kunrg, h.netwr AS netwr_h, h.waerk,
    h.bukrs, h.vbtyp, h.rfbsk, h.fksto, h.sfakn, i.matnr, i.arktx, i.fkimg, i.vrkme, i.netwr AS netwr_i, i.mwsbp,
    i.werks, i.matkl, i.pstyv, i.aubel, i.charg, coalesce(s.parnr, '') AS parnr, h.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'billing' AS _source
  FROM bill_itm i JOIN bill_hdr h ON i.vbeln = h.vbeln LEFT JOIN bill_seller s ON i.vbeln = s.vbeln),
silver_billing AS (
  SELECT regexp_replace(trim(vbeln, ' '), '^0+', '') AS billing_id, regexp_replace(trim(posnr, ' '), '^0+', '') AS billing_item, trim(fkart, ' ') AS billing_type,
    nullif((CASE WHEN trim(fkdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS billing_date, trim(vkorg, ' ') AS sales_org, trim(vtweg, ' ') AS dist_channel, trim(spart, ' ') AS division,
    regexp_replace(trim(kunag, ' '), '^0+', '') AS customer_id, regexp_replace(trim(kunrg, ' '), '^0+', '') AS payer_id, CASE WHEN netwr_h IS NULL OR trim(netwr_h, ' ') = '' THEN CAST(0 AS DECIMAL(15,2)) WHEN regexp_full_match(trim(netwr_h, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(netwr_h, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) WHEN regexp_full_match(trim(netwr_h, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(netwr_h, ' '), '-') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END AS net_value_header,
    trim(waerk, ' ') AS currency, trim(bukrs, ' ') AS company_code, trim(vbtyp, ' ') AS sd_doc_category,
    trim(rfbsk, ' ') AS billing_status, coalesce(trim(fksto, ' ') = 'X', false) AS is_cancelled, trim(sfakn, ' ') AS cancelled_billing,
    regexp_replace(trim(matnr, ' '), '^0+', '') AS material_id, trim(arktx, ' ') AS item_description, CASE WHEN fkimg IS NULL OR trim(fkimg, ' ') = '' THEN CAST(0 AS DECIMAL(13,3)) WHEN regexp_full_match(trim(fkimg, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(fkimg, ' ') AS DECIMAL(38,10)), 3) AS DECIMAL(13,3)) WHEN regexp_full_match(trim(fkimg, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(fkimg, ' '), '-') AS DECIMAL(38,10)), 3) AS DECIMAL(13,3)) END AS billed_qty,
    trim(vrkme, ' ') AS sales_unit, CASE WHEN netwr_i IS NULL OR trim(netwr_i, ' ') = '' THEN CAST(0 AS DECIMAL(15,2)) WHEN regexp_full_match(trim(netwr_i, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(netwr_i, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) WHEN regexp_full_match(trim(netwr_i, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(netwr_i, ' '), '-') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END AS net_value_item, CASE WHEN mwsbp IS NULL OR trim(mwsbp, ' ') = '' THEN CAST(0 AS DECIMAL(15,2)) WHEN regexp_full_match(trim(mwsbp, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(mwsbp, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) WHEN regexp_full_match(trim(mwsbp, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(mwsbp, ' '), '-') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END AS tax_amount,
    trim(werks, ' ') AS plant, trim(matkl, ' ') AS material_group, trim(pstyv, ' ') AS item_category,
    regexp_replace(trim(aubel, ' '), '^0+', '') AS sales_order_ref, trim(charg, ' ') AS batch, regexp_replace(trim(parnr, ' '), '^0+', '') AS seller_id,
    CASE WHEN trim(vbtyp, ' ') IN ('O', 'N') THEN '0' ELSE '1' END AS invoice_type,
    CASE WHEN coalesce(trim(fksto, ' ') = 'X', false) THEN '0' WHEN coalesce(trim(sfakn, ' ') <> '', false) THEN '0' WHEN trim(rfbsk, ' ') = 'C' THEN '2'
         WHEN trim(rfbsk, ' ') IN ('A', 'B') THEN '1' WHEN trim(rfbsk, ' ') = '' THEN '2' ELSE '1' END AS invoice_status,
    nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS created_date, _loaded_at
  FROM bronze_billing)
SELECT * FROM silver_billing
),
silver_customer_rows AS (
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
SELECT * FROM silver_customer
),
silver_material_rows AS (
WITH bronze_material AS (
  SELECT m.matnr, m.mtart, m.matkl, m.spart, m.meins, m.mfrnr, t.maktx, 'S' AS spras, '' AS werks, m.ersda,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'material' AS _source
  FROM mara m JOIN (SELECT matnr, max(maktx) AS maktx FROM makt WHERE trim(spras, ' ') = 'S' GROUP BY matnr) t
    ON m.matnr = t.matnr),
silver_material_base AS (
  SELECT regexp_replace(trim(matnr, ' '), '^0+', '') AS material_id, trim(maktx, ' ') AS description, trim(mtart, ' ') AS material_type,
    trim(matkl, ' ') AS material_group, trim(spart, ' ') AS division, trim(meins, ' ') AS base_uom, trim(mfrnr, ' ') AS manufacturer,
    coalesce(trim(werks, ' '), '') AS plant, nullif((CASE WHEN trim(ersda, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(ersda, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(ersda, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(ersda, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(ersda, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS created_date, _loaded_at
  FROM bronze_material),
silver_material AS (
  SELECT material_id, description, material_type, material_group, division, base_uom, manufacturer, plant,
    CASE WHEN division LIKE 'M%' AND material_group = '0005' THEN 'JD'
         WHEN manufacturer IN ('0000100005', '0000100157') THEN 'JD' ELSE 'OTHER' END AS brand,
    CASE WHEN division LIKE 'M%' AND material_group = '0005' THEN 'MACHINERY'
         WHEN manufacturer IN ('0000100005', '0000100157') THEN 'PARTS' ELSE 'OTHER' END AS item_category,
    coalesce(NOT (division LIKE 'M%' AND material_group = '0005'), true) AND coalesce(manufacturer IN ('0000100005', '0000100157'), false) AS is_jd_part,
    coalesce(division LIKE 'M%' AND material_group = '0005', false) AS is_jd_machine,
    created_date, _loaded_at
  FROM silver_material_base)
SELECT * FROM silver_material
),
lines AS (
  SELECT company_code, currency, net_value_item,
    CASE WHEN is_cancelled THEN 'cancelled'
         WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM silver_customer_rows WHERE customer_id IS NOT NULL) THEN 'unknown customer'
         WHEN material_id IS NULL OR material_id NOT IN (SELECT material_id FROM silver_material_rows WHERE material_id IS NOT NULL) THEN 'unknown material'
         WHEN material_id NOT IN (SELECT material_id FROM silver_material_rows WHERE brand = 'JD') THEN 'other brand'
         ELSE 'reported' END AS outcome
  FROM silver_billing_rows)
SELECT company_code, currency, outcome, count(*) AS lines, CAST(sum(coalesce(net_value_item, 0)) AS DECIMAL(25,2)) AS net_value
FROM lines GROUP BY ALL
