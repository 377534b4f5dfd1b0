-- Reference result of newest invoices top in DuckDB SQL.
WITH h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, coalesce(trim(fksto, ' ') = 'X', false) DESC,
      fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, erdat DESC NULLS LAST, erzet DESC NULLS LAST, ernam DESC NULLS LAST, aedat DESC NULLS LAST) AS rn FROM vbrk) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY nullif((CASE WHEN trim(fkdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, vbeln ASC) AS INTEGER) AS rank, vbeln,
  nullif((CASE WHEN trim(fkdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS billing_date, kunag
FROM h ORDER BY nullif((CASE WHEN trim(fkdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, vbeln ASC LIMIT 100
