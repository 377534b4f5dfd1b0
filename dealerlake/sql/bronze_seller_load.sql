-- Reference result of bronze seller load in DuckDB SQL.
SELECT parnr AS seller_id, '' AS seller_name, '' AS document, '' AS phone, '' AS email,
  TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'seller' AS _source
FROM (SELECT DISTINCT parnr FROM vbpa WHERE trim(parvw, ' ') = 'VE' AND coalesce(trim(parnr, ' ') <> '', false))
