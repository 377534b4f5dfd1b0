-- Reference result of dated address join in DuckDB SQL.
SELECT k.kunnr, a.date_from, a.street, a.city1, a.tel_number
FROM kna1 k LEFT JOIN (SELECT * FROM adrc WHERE trim(nation, ' ') = ''
    AND CAST(try_strptime(trim(date_from, ' '), '%Y%m%d') AS DATE) <= DATE '2025-07-01') a
  ON k.adrnr = a.addrnumber AND coalesce(trim(k.adrnr, ' ') <> '', false)
