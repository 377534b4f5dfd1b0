-- Reference result of bronze material load in DuckDB SQL.
WITH bronze_material AS (
  SELECT m.matnr, m.mtart, m.matkl, m.spart, m.meins, m.mfrnr, t.maktx, 'S' AS spras, '' AS werks, m.ersda,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'material' AS _source
  FROM mara m JOIN (SELECT matnr, max(maktx) AS maktx FROM makt WHERE trim(spras, ' ') = 'S' GROUP BY matnr) t
    ON m.matnr = t.matnr)
SELECT * FROM bronze_material
