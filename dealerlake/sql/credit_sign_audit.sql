-- Reference result of credit sign audit in DuckDB SQL.
WITH amounts AS (
  SELECT CASE WHEN regexp_full_match(trim(netwr, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(netwr, ' ') AS DECIMAL(38,10))
              WHEN regexp_full_match(trim(netwr, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST('-' || rtrim(trim(netwr, ' '), '-') AS DECIMAL(38,10)) END AS amount
  FROM vbrp WHERE vbeln IN (SELECT vbeln FROM vbrk WHERE trim(vbtyp, ' ') = 'O'))
SELECT CASE WHEN amount < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END AS sign, count(*) AS n_items
FROM amounts WHERE amount IS NOT NULL GROUP BY 1
