-- Reference result of seller directory in DuckDB SQL.
SELECT DISTINCT k.kunnr AS seller_account, k.stcd1 AS tax_id, k.name1 AS name, a.tel_number AS phone,
  '' AS email, k.erdat AS created
FROM (SELECT DISTINCT trim(kunnr, ' ') AS kunnr FROM vbpa WHERE trim(parvw, ' ') = 'VE' AND coalesce(trim(kunnr, ' ') <> '', false)) s
JOIN kna1 k ON k.kunnr = s.kunnr
LEFT JOIN (SELECT * FROM adrc WHERE trim(nation, ' ') = '') a ON k.adrnr = a.addrnumber AND coalesce(trim(k.adrnr, ' ') <> '', false)
