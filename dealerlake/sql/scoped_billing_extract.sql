-- Reference result of scoped billing extract in DuckDB SQL.
SELECT vbeln, fkart, fkdat, vkorg, kunag, netwr FROM vbrk
WHERE trim(vkorg, ' ') = 'CL10' AND nullif((CASE WHEN trim(fkdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') >= DATE '2025-01-01' AND coalesce(trim(kunag, ' ') <> '', false) AND starts_with(fkart, 'Z')
