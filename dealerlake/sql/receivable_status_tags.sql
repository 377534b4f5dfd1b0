-- Reference result of receivable status tags in DuckDB SQL.
SELECT bukrs, kunnr, belnr, gjahr, buzei, budat, zfbdt, dmbtr,
  CASE WHEN coalesce(trim(augbl, ' ') <> '', false) THEN 'CLEARED' ELSE 'OPEN' END AS tag,
  CASE WHEN coalesce(trim(augbl, ' ') <> '', false) THEN augbl END AS augbl, CASE WHEN coalesce(trim(augbl, ' ') <> '', false) THEN augdt END AS augdt
FROM ar_items
