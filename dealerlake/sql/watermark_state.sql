-- Reference result of watermark state in DuckDB SQL.
SELECT 'sales_order' AS source, max(nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) AS watermark FROM vbak
UNION ALL SELECT 'billing', max(nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) FROM vbrk
UNION ALL SELECT 'receivables', max(nullif((CASE WHEN trim(budat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(budat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(budat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(budat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(budat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) FROM ar_items
