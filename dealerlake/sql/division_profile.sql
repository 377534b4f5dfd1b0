-- Reference result of division profile in DuckDB SQL.
SELECT spart AS division,
  CASE WHEN spart LIKE 'MN%' OR spart LIKE 'MU%' THEN 'Check pattern' ELSE 'Machinery' END AS label,
  count(*) AS n_materials
FROM mara WHERE spart LIKE 'M%' GROUP BY spart
