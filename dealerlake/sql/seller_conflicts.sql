-- Reference result of seller conflicts in DuckDB SQL.
WITH docs AS (
  SELECT DISTINCT vbeln, 'order' AS doc_kind FROM vbak UNION ALL SELECT DISTINCT vbeln, 'invoice' FROM vbrk),
s AS (SELECT vbeln, count(DISTINCT CASE WHEN trim(posnr, ' ') = '000000' THEN parnr END) AS n_header,
        count(*) FILTER (WHERE NOT (trim(posnr, ' ') = '000000')) AS n_item
      FROM vbpa WHERE trim(parvw, ' ') = 'VE' AND coalesce(trim(parnr, ' ') <> '', false) GROUP BY vbeln)
SELECT d.vbeln, d.doc_kind,
  CASE WHEN coalesce(s.n_header, 0) >= 2 THEN 'multiple'
       WHEN coalesce(s.n_header, 0) = 0 AND coalesce(s.n_item, 0) > 0 THEN 'item only'
       WHEN s.vbeln IS NULL THEN 'none' END AS issue,
  CAST(coalesce(s.n_header, 0) AS BIGINT) AS n_header_sellers
FROM docs d LEFT JOIN s ON d.vbeln = s.vbeln
WHERE (coalesce(s.n_header, 0) >= 2) OR (coalesce(s.n_header, 0) = 0 AND coalesce(s.n_item, 0) > 0) OR s.vbeln IS NULL
