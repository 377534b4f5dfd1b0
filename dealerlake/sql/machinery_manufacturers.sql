-- Reference result of machinery manufacturers in DuckDB SQL.
SELECT trim(mfrnr, ' ') AS manufacturer, count(*) AS n_materials FROM mara
WHERE trim(spart, ' ') LIKE 'M%' GROUP BY trim(mfrnr, ' ') ORDER BY 1
