-- Reference result of late clearing refresh in DuckDB SQL.
WITH target AS (SELECT bukrs, kunnr, belnr, gjahr, buzei, budat, bldat, zfbdt, dmbtr, waers, augbl, augdt, '' AS zterm, '' AS xblnr, TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'receivables' AS _source
FROM (SELECT *, row_number() OVER (PARTITION BY bukrs, kunnr, belnr, gjahr, buzei ORDER BY coalesce(trim(augbl, ' ') <> '', false) DESC, nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
    budat DESC NULLS LAST, bldat DESC NULLS LAST, zfbdt DESC NULLS LAST, dmbtr DESC NULLS LAST, waers DESC NULLS LAST, augbl DESC NULLS LAST, augdt DESC NULLS LAST) AS rn FROM ar_items WHERE nullif((CASE WHEN trim(budat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(budat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(budat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(budat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(budat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') IS NULL OR nullif((CASE WHEN trim(budat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(budat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(budat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(budat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(budat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') >= DATE '2025-01-01') WHERE rn = 1),
late AS (SELECT DISTINCT bukrs, kunnr, belnr, gjahr, buzei FROM ar_items WHERE nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') >= DATE '2025-01-01'),
fresh AS (SELECT f.* FROM (SELECT bukrs, kunnr, belnr, gjahr, buzei, budat, bldat, zfbdt, dmbtr, waers, augbl, augdt, '' AS zterm, '' AS xblnr, TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'receivables' AS _source
FROM (SELECT *, row_number() OVER (PARTITION BY bukrs, kunnr, belnr, gjahr, buzei ORDER BY coalesce(trim(augbl, ' ') <> '', false) DESC, nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
    budat DESC NULLS LAST, bldat DESC NULLS LAST, zfbdt DESC NULLS LAST, dmbtr DESC NULLS LAST, waers DESC NULLS LAST, augbl DESC NULLS LAST, augdt DESC NULLS LAST) AS rn FROM ar_items ) WHERE rn = 1) f JOIN late l USING (bukrs, kunnr, belnr, gjahr, buzei))
SELECT t.* FROM target t ANTI JOIN late l USING (bukrs, kunnr, belnr, gjahr, buzei)
UNION ALL SELECT * FROM fresh
