-- Reference result of gold seller in DuckDB SQL.
SELECT seller_id AS identification, seller_id AS id, '' AS document, '' AS companyName, '' AS phones,
  '' AS email, '' AS createdAt, coalesce(strftime(TIMESTAMP '2025-07-01 06:00:00', '%d-%m-%Y %H:%M:%S'), '') AS updatedAt
FROM (SELECT DISTINCT regexp_replace(trim(parnr, ' '), '^0+', '') AS seller_id FROM vbpa WHERE trim(parvw, ' ') = 'VE' AND coalesce(trim(parnr, ' ') <> '', false))
