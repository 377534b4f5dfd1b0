-- Reference result of gold item in DuckDB SQL.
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
SELECT '11111111-1_1010' AS identification, coalesce(CAST(material_id AS VARCHAR), '') AS id, coalesce(strftime(created_date, '%d-%m-%Y %H:%M:%S'), '') AS createdAt,
  coalesce(strftime(_loaded_at, '%d-%m-%Y %H:%M:%S'), '') AS updatedAt, coalesce(CAST(material_id AS VARCHAR), '') AS sku, coalesce(CAST(description AS VARCHAR), '') AS description
FROM silver_material WHERE brand = 'JD'
