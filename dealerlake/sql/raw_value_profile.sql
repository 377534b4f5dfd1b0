-- Reference result of raw value profile in DuckDB SQL.
SELECT 'kna1' AS table_name, 'kunnr' AS column_name, count(*) FILTER (WHERE kunnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(kunnr, ' ') = '') AS blanks, count(*) FILTER (WHERE kunnr <> trim(kunnr, ' ')) AS padded, count(*) FILTER (WHERE trim(kunnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'name1' AS column_name, count(*) FILTER (WHERE name1 IS NULL) AS nulls, count(*) FILTER (WHERE trim(name1, ' ') = '') AS blanks, count(*) FILTER (WHERE name1 <> trim(name1, ' ')) AS padded, count(*) FILTER (WHERE trim(name1, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'name2' AS column_name, count(*) FILTER (WHERE name2 IS NULL) AS nulls, count(*) FILTER (WHERE trim(name2, ' ') = '') AS blanks, count(*) FILTER (WHERE name2 <> trim(name2, ' ')) AS padded, count(*) FILTER (WHERE trim(name2, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'stcd1' AS column_name, count(*) FILTER (WHERE stcd1 IS NULL) AS nulls, count(*) FILTER (WHERE trim(stcd1, ' ') = '') AS blanks, count(*) FILTER (WHERE stcd1 <> trim(stcd1, ' ')) AS padded, count(*) FILTER (WHERE trim(stcd1, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'stcd2' AS column_name, count(*) FILTER (WHERE stcd2 IS NULL) AS nulls, count(*) FILTER (WHERE trim(stcd2, ' ') = '') AS blanks, count(*) FILTER (WHERE stcd2 <> trim(stcd2, ' ')) AS padded, count(*) FILTER (WHERE trim(stcd2, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'ktokd' AS column_name, count(*) FILTER (WHERE ktokd IS NULL) AS nulls, count(*) FILTER (WHERE trim(ktokd, ' ') = '') AS blanks, count(*) FILTER (WHERE ktokd <> trim(ktokd, ' ')) AS padded, count(*) FILTER (WHERE trim(ktokd, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'land1' AS column_name, count(*) FILTER (WHERE land1 IS NULL) AS nulls, count(*) FILTER (WHERE trim(land1, ' ') = '') AS blanks, count(*) FILTER (WHERE land1 <> trim(land1, ' ')) AS padded, count(*) FILTER (WHERE trim(land1, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'regio' AS column_name, count(*) FILTER (WHERE regio IS NULL) AS nulls, count(*) FILTER (WHERE trim(regio, ' ') = '') AS blanks, count(*) FILTER (WHERE regio <> trim(regio, ' ')) AS padded, count(*) FILTER (WHERE trim(regio, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'spras' AS column_name, count(*) FILTER (WHERE spras IS NULL) AS nulls, count(*) FILTER (WHERE trim(spras, ' ') = '') AS blanks, count(*) FILTER (WHERE spras <> trim(spras, ' ')) AS padded, count(*) FILTER (WHERE trim(spras, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'brsch' AS column_name, count(*) FILTER (WHERE brsch IS NULL) AS nulls, count(*) FILTER (WHERE trim(brsch, ' ') = '') AS blanks, count(*) FILTER (WHERE brsch <> trim(brsch, ' ')) AS padded, count(*) FILTER (WHERE trim(brsch, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'kukla' AS column_name, count(*) FILTER (WHERE kukla IS NULL) AS nulls, count(*) FILTER (WHERE trim(kukla, ' ') = '') AS blanks, count(*) FILTER (WHERE kukla <> trim(kukla, ' ')) AS padded, count(*) FILTER (WHERE trim(kukla, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'erdat' AS column_name, count(*) FILTER (WHERE erdat IS NULL) AS nulls, count(*) FILTER (WHERE trim(erdat, ' ') = '') AS blanks, count(*) FILTER (WHERE erdat <> trim(erdat, ' ')) AS padded, count(*) FILTER (WHERE trim(erdat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(erdat, ' ') <> '', false) AND trim(erdat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'ernam' AS column_name, count(*) FILTER (WHERE ernam IS NULL) AS nulls, count(*) FILTER (WHERE trim(ernam, ' ') = '') AS blanks, count(*) FILTER (WHERE ernam <> trim(ernam, ' ')) AS padded, count(*) FILTER (WHERE trim(ernam, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'loevm' AS column_name, count(*) FILTER (WHERE loevm IS NULL) AS nulls, count(*) FILTER (WHERE trim(loevm, ' ') = '') AS blanks, count(*) FILTER (WHERE loevm <> trim(loevm, ' ')) AS padded, count(*) FILTER (WHERE trim(loevm, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'kna1' AS table_name, 'adrnr' AS column_name, count(*) FILTER (WHERE adrnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(adrnr, ' ') = '') AS blanks, count(*) FILTER (WHERE adrnr <> trim(adrnr, ' ')) AS padded, count(*) FILTER (WHERE trim(adrnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM kna1
UNION ALL
SELECT 'adrc' AS table_name, 'addrnumber' AS column_name, count(*) FILTER (WHERE addrnumber IS NULL) AS nulls, count(*) FILTER (WHERE trim(addrnumber, ' ') = '') AS blanks, count(*) FILTER (WHERE addrnumber <> trim(addrnumber, ' ')) AS padded, count(*) FILTER (WHERE trim(addrnumber, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'date_from' AS column_name, count(*) FILTER (WHERE date_from IS NULL) AS nulls, count(*) FILTER (WHERE trim(date_from, ' ') = '') AS blanks, count(*) FILTER (WHERE date_from <> trim(date_from, ' ')) AS padded, count(*) FILTER (WHERE trim(date_from, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(date_from, ' ') <> '', false) AND trim(date_from, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(date_from, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(date_from, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(date_from, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(date_from, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date_from, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'nation' AS column_name, count(*) FILTER (WHERE nation IS NULL) AS nulls, count(*) FILTER (WHERE trim(nation, ' ') = '') AS blanks, count(*) FILTER (WHERE nation <> trim(nation, ' ')) AS padded, count(*) FILTER (WHERE trim(nation, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'street' AS column_name, count(*) FILTER (WHERE street IS NULL) AS nulls, count(*) FILTER (WHERE trim(street, ' ') = '') AS blanks, count(*) FILTER (WHERE street <> trim(street, ' ')) AS padded, count(*) FILTER (WHERE trim(street, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'house_num1' AS column_name, count(*) FILTER (WHERE house_num1 IS NULL) AS nulls, count(*) FILTER (WHERE trim(house_num1, ' ') = '') AS blanks, count(*) FILTER (WHERE house_num1 <> trim(house_num1, ' ')) AS padded, count(*) FILTER (WHERE trim(house_num1, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'city1' AS column_name, count(*) FILTER (WHERE city1 IS NULL) AS nulls, count(*) FILTER (WHERE trim(city1, ' ') = '') AS blanks, count(*) FILTER (WHERE city1 <> trim(city1, ' ')) AS padded, count(*) FILTER (WHERE trim(city1, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'city2' AS column_name, count(*) FILTER (WHERE city2 IS NULL) AS nulls, count(*) FILTER (WHERE trim(city2, ' ') = '') AS blanks, count(*) FILTER (WHERE city2 <> trim(city2, ' ')) AS padded, count(*) FILTER (WHERE trim(city2, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'post_code1' AS column_name, count(*) FILTER (WHERE post_code1 IS NULL) AS nulls, count(*) FILTER (WHERE trim(post_code1, ' ') = '') AS blanks, count(*) FILTER (WHERE post_code1 <> trim(post_code1, ' ')) AS padded, count(*) FILTER (WHERE trim(post_code1, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS nulls, count(*) FILTER (WHERE trim(region, ' ') = '') AS blanks, count(*) FILTER (WHERE region <> trim(region, ' ')) AS padded, count(*) FILTER (WHERE trim(region, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS nulls, count(*) FILTER (WHERE trim(country, ' ') = '') AS blanks, count(*) FILTER (WHERE country <> trim(country, ' ')) AS padded, count(*) FILTER (WHERE trim(country, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'tel_number' AS column_name, count(*) FILTER (WHERE tel_number IS NULL) AS nulls, count(*) FILTER (WHERE trim(tel_number, ' ') = '') AS blanks, count(*) FILTER (WHERE tel_number <> trim(tel_number, ' ')) AS padded, count(*) FILTER (WHERE trim(tel_number, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'adrc' AS table_name, 'fax_number' AS column_name, count(*) FILTER (WHERE fax_number IS NULL) AS nulls, count(*) FILTER (WHERE trim(fax_number, ' ') = '') AS blanks, count(*) FILTER (WHERE fax_number <> trim(fax_number, ' ')) AS padded, count(*) FILTER (WHERE trim(fax_number, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM adrc
UNION ALL
SELECT 'mara' AS table_name, 'matnr' AS column_name, count(*) FILTER (WHERE matnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(matnr, ' ') = '') AS blanks, count(*) FILTER (WHERE matnr <> trim(matnr, ' ')) AS padded, count(*) FILTER (WHERE trim(matnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'mtart' AS column_name, count(*) FILTER (WHERE mtart IS NULL) AS nulls, count(*) FILTER (WHERE trim(mtart, ' ') = '') AS blanks, count(*) FILTER (WHERE mtart <> trim(mtart, ' ')) AS padded, count(*) FILTER (WHERE trim(mtart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'matkl' AS column_name, count(*) FILTER (WHERE matkl IS NULL) AS nulls, count(*) FILTER (WHERE trim(matkl, ' ') = '') AS blanks, count(*) FILTER (WHERE matkl <> trim(matkl, ' ')) AS padded, count(*) FILTER (WHERE trim(matkl, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'spart' AS column_name, count(*) FILTER (WHERE spart IS NULL) AS nulls, count(*) FILTER (WHERE trim(spart, ' ') = '') AS blanks, count(*) FILTER (WHERE spart <> trim(spart, ' ')) AS padded, count(*) FILTER (WHERE trim(spart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'prdha' AS column_name, count(*) FILTER (WHERE prdha IS NULL) AS nulls, count(*) FILTER (WHERE trim(prdha, ' ') = '') AS blanks, count(*) FILTER (WHERE prdha <> trim(prdha, ' ')) AS padded, count(*) FILTER (WHERE trim(prdha, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'mfrnr' AS column_name, count(*) FILTER (WHERE mfrnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(mfrnr, ' ') = '') AS blanks, count(*) FILTER (WHERE mfrnr <> trim(mfrnr, ' ')) AS padded, count(*) FILTER (WHERE trim(mfrnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'mfrpn' AS column_name, count(*) FILTER (WHERE mfrpn IS NULL) AS nulls, count(*) FILTER (WHERE trim(mfrpn, ' ') = '') AS blanks, count(*) FILTER (WHERE mfrpn <> trim(mfrpn, ' ')) AS padded, count(*) FILTER (WHERE trim(mfrpn, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'meins' AS column_name, count(*) FILTER (WHERE meins IS NULL) AS nulls, count(*) FILTER (WHERE trim(meins, ' ') = '') AS blanks, count(*) FILTER (WHERE meins <> trim(meins, ' ')) AS padded, count(*) FILTER (WHERE trim(meins, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'brgew' AS column_name, count(*) FILTER (WHERE brgew IS NULL) AS nulls, count(*) FILTER (WHERE trim(brgew, ' ') = '') AS blanks, count(*) FILTER (WHERE brgew <> trim(brgew, ' ')) AS padded, count(*) FILTER (WHERE trim(brgew, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(brgew, ' ') <> '', false) AND NOT (regexp_full_match(trim(brgew, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(brgew, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'ntgew' AS column_name, count(*) FILTER (WHERE ntgew IS NULL) AS nulls, count(*) FILTER (WHERE trim(ntgew, ' ') = '') AS blanks, count(*) FILTER (WHERE ntgew <> trim(ntgew, ' ')) AS padded, count(*) FILTER (WHERE trim(ntgew, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(ntgew, ' ') <> '', false) AND NOT (regexp_full_match(trim(ntgew, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(ntgew, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'gewei' AS column_name, count(*) FILTER (WHERE gewei IS NULL) AS nulls, count(*) FILTER (WHERE trim(gewei, ' ') = '') AS blanks, count(*) FILTER (WHERE gewei <> trim(gewei, ' ')) AS padded, count(*) FILTER (WHERE trim(gewei, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'lvorm' AS column_name, count(*) FILTER (WHERE lvorm IS NULL) AS nulls, count(*) FILTER (WHERE trim(lvorm, ' ') = '') AS blanks, count(*) FILTER (WHERE lvorm <> trim(lvorm, ' ')) AS padded, count(*) FILTER (WHERE trim(lvorm, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'ersda' AS column_name, count(*) FILTER (WHERE ersda IS NULL) AS nulls, count(*) FILTER (WHERE trim(ersda, ' ') = '') AS blanks, count(*) FILTER (WHERE ersda <> trim(ersda, ' ')) AS padded, count(*) FILTER (WHERE trim(ersda, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(ersda, ' ') <> '', false) AND trim(ersda, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(ersda, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(ersda, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(ersda, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(ersda, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(ersda, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'mara' AS table_name, 'laeda' AS column_name, count(*) FILTER (WHERE laeda IS NULL) AS nulls, count(*) FILTER (WHERE trim(laeda, ' ') = '') AS blanks, count(*) FILTER (WHERE laeda <> trim(laeda, ' ')) AS padded, count(*) FILTER (WHERE trim(laeda, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(laeda, ' ') <> '', false) AND trim(laeda, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(laeda, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(laeda, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(laeda, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(laeda, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(laeda, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM mara
UNION ALL
SELECT 'makt' AS table_name, 'matnr' AS column_name, count(*) FILTER (WHERE matnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(matnr, ' ') = '') AS blanks, count(*) FILTER (WHERE matnr <> trim(matnr, ' ')) AS padded, count(*) FILTER (WHERE trim(matnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM makt
UNION ALL
SELECT 'makt' AS table_name, 'spras' AS column_name, count(*) FILTER (WHERE spras IS NULL) AS nulls, count(*) FILTER (WHERE trim(spras, ' ') = '') AS blanks, count(*) FILTER (WHERE spras <> trim(spras, ' ')) AS padded, count(*) FILTER (WHERE trim(spras, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM makt
UNION ALL
SELECT 'makt' AS table_name, 'maktx' AS column_name, count(*) FILTER (WHERE maktx IS NULL) AS nulls, count(*) FILTER (WHERE trim(maktx, ' ') = '') AS blanks, count(*) FILTER (WHERE maktx <> trim(maktx, ' ')) AS padded, count(*) FILTER (WHERE trim(maktx, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM makt
UNION ALL
SELECT 'vbak' AS table_name, 'vbeln' AS column_name, count(*) FILTER (WHERE vbeln IS NULL) AS nulls, count(*) FILTER (WHERE trim(vbeln, ' ') = '') AS blanks, count(*) FILTER (WHERE vbeln <> trim(vbeln, ' ')) AS padded, count(*) FILTER (WHERE trim(vbeln, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'erdat' AS column_name, count(*) FILTER (WHERE erdat IS NULL) AS nulls, count(*) FILTER (WHERE trim(erdat, ' ') = '') AS blanks, count(*) FILTER (WHERE erdat <> trim(erdat, ' ')) AS padded, count(*) FILTER (WHERE trim(erdat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(erdat, ' ') <> '', false) AND trim(erdat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'erzet' AS column_name, count(*) FILTER (WHERE erzet IS NULL) AS nulls, count(*) FILTER (WHERE trim(erzet, ' ') = '') AS blanks, count(*) FILTER (WHERE erzet <> trim(erzet, ' ')) AS padded, count(*) FILTER (WHERE trim(erzet, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'ernam' AS column_name, count(*) FILTER (WHERE ernam IS NULL) AS nulls, count(*) FILTER (WHERE trim(ernam, ' ') = '') AS blanks, count(*) FILTER (WHERE ernam <> trim(ernam, ' ')) AS padded, count(*) FILTER (WHERE trim(ernam, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'audat' AS column_name, count(*) FILTER (WHERE audat IS NULL) AS nulls, count(*) FILTER (WHERE trim(audat, ' ') = '') AS blanks, count(*) FILTER (WHERE audat <> trim(audat, ' ')) AS padded, count(*) FILTER (WHERE trim(audat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(audat, ' ') <> '', false) AND trim(audat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(audat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(audat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(audat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(audat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(audat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'auart' AS column_name, count(*) FILTER (WHERE auart IS NULL) AS nulls, count(*) FILTER (WHERE trim(auart, ' ') = '') AS blanks, count(*) FILTER (WHERE auart <> trim(auart, ' ')) AS padded, count(*) FILTER (WHERE trim(auart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'vkorg' AS column_name, count(*) FILTER (WHERE vkorg IS NULL) AS nulls, count(*) FILTER (WHERE trim(vkorg, ' ') = '') AS blanks, count(*) FILTER (WHERE vkorg <> trim(vkorg, ' ')) AS padded, count(*) FILTER (WHERE trim(vkorg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'vtweg' AS column_name, count(*) FILTER (WHERE vtweg IS NULL) AS nulls, count(*) FILTER (WHERE trim(vtweg, ' ') = '') AS blanks, count(*) FILTER (WHERE vtweg <> trim(vtweg, ' ')) AS padded, count(*) FILTER (WHERE trim(vtweg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'spart' AS column_name, count(*) FILTER (WHERE spart IS NULL) AS nulls, count(*) FILTER (WHERE trim(spart, ' ') = '') AS blanks, count(*) FILTER (WHERE spart <> trim(spart, ' ')) AS padded, count(*) FILTER (WHERE trim(spart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'vkbur' AS column_name, count(*) FILTER (WHERE vkbur IS NULL) AS nulls, count(*) FILTER (WHERE trim(vkbur, ' ') = '') AS blanks, count(*) FILTER (WHERE vkbur <> trim(vkbur, ' ')) AS padded, count(*) FILTER (WHERE trim(vkbur, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'vkgrp' AS column_name, count(*) FILTER (WHERE vkgrp IS NULL) AS nulls, count(*) FILTER (WHERE trim(vkgrp, ' ') = '') AS blanks, count(*) FILTER (WHERE vkgrp <> trim(vkgrp, ' ')) AS padded, count(*) FILTER (WHERE trim(vkgrp, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'kunnr' AS column_name, count(*) FILTER (WHERE kunnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(kunnr, ' ') = '') AS blanks, count(*) FILTER (WHERE kunnr <> trim(kunnr, ' ')) AS padded, count(*) FILTER (WHERE trim(kunnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'netwr' AS column_name, count(*) FILTER (WHERE netwr IS NULL) AS nulls, count(*) FILTER (WHERE trim(netwr, ' ') = '') AS blanks, count(*) FILTER (WHERE netwr <> trim(netwr, ' ')) AS padded, count(*) FILTER (WHERE trim(netwr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(netwr, ' ') <> '', false) AND NOT (regexp_full_match(trim(netwr, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(netwr, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'waerk' AS column_name, count(*) FILTER (WHERE waerk IS NULL) AS nulls, count(*) FILTER (WHERE trim(waerk, ' ') = '') AS blanks, count(*) FILTER (WHERE waerk <> trim(waerk, ' ')) AS padded, count(*) FILTER (WHERE trim(waerk, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbak' AS table_name, 'aedat' AS column_name, count(*) FILTER (WHERE aedat IS NULL) AS nulls, count(*) FILTER (WHERE trim(aedat, ' ') = '') AS blanks, count(*) FILTER (WHERE aedat <> trim(aedat, ' ')) AS padded, count(*) FILTER (WHERE trim(aedat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(aedat, ' ') <> '', false) AND trim(aedat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbak
UNION ALL
SELECT 'vbap' AS table_name, 'vbeln' AS column_name, count(*) FILTER (WHERE vbeln IS NULL) AS nulls, count(*) FILTER (WHERE trim(vbeln, ' ') = '') AS blanks, count(*) FILTER (WHERE vbeln <> trim(vbeln, ' ')) AS padded, count(*) FILTER (WHERE trim(vbeln, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'posnr' AS column_name, count(*) FILTER (WHERE posnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(posnr, ' ') = '') AS blanks, count(*) FILTER (WHERE posnr <> trim(posnr, ' ')) AS padded, count(*) FILTER (WHERE trim(posnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'matnr' AS column_name, count(*) FILTER (WHERE matnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(matnr, ' ') = '') AS blanks, count(*) FILTER (WHERE matnr <> trim(matnr, ' ')) AS padded, count(*) FILTER (WHERE trim(matnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'arktx' AS column_name, count(*) FILTER (WHERE arktx IS NULL) AS nulls, count(*) FILTER (WHERE trim(arktx, ' ') = '') AS blanks, count(*) FILTER (WHERE arktx <> trim(arktx, ' ')) AS padded, count(*) FILTER (WHERE trim(arktx, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'kwmeng' AS column_name, count(*) FILTER (WHERE kwmeng IS NULL) AS nulls, count(*) FILTER (WHERE trim(kwmeng, ' ') = '') AS blanks, count(*) FILTER (WHERE kwmeng <> trim(kwmeng, ' ')) AS padded, count(*) FILTER (WHERE trim(kwmeng, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(kwmeng, ' ') <> '', false) AND NOT (regexp_full_match(trim(kwmeng, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(kwmeng, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'vrkme' AS column_name, count(*) FILTER (WHERE vrkme IS NULL) AS nulls, count(*) FILTER (WHERE trim(vrkme, ' ') = '') AS blanks, count(*) FILTER (WHERE vrkme <> trim(vrkme, ' ')) AS padded, count(*) FILTER (WHERE trim(vrkme, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'netwr' AS column_name, count(*) FILTER (WHERE netwr IS NULL) AS nulls, count(*) FILTER (WHERE trim(netwr, ' ') = '') AS blanks, count(*) FILTER (WHERE netwr <> trim(netwr, ' ')) AS padded, count(*) FILTER (WHERE trim(netwr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(netwr, ' ') <> '', false) AND NOT (regexp_full_match(trim(netwr, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(netwr, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'werks' AS column_name, count(*) FILTER (WHERE werks IS NULL) AS nulls, count(*) FILTER (WHERE trim(werks, ' ') = '') AS blanks, count(*) FILTER (WHERE werks <> trim(werks, ' ')) AS padded, count(*) FILTER (WHERE trim(werks, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'lgort' AS column_name, count(*) FILTER (WHERE lgort IS NULL) AS nulls, count(*) FILTER (WHERE trim(lgort, ' ') = '') AS blanks, count(*) FILTER (WHERE lgort <> trim(lgort, ' ')) AS padded, count(*) FILTER (WHERE trim(lgort, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'matkl' AS column_name, count(*) FILTER (WHERE matkl IS NULL) AS nulls, count(*) FILTER (WHERE trim(matkl, ' ') = '') AS blanks, count(*) FILTER (WHERE matkl <> trim(matkl, ' ')) AS padded, count(*) FILTER (WHERE trim(matkl, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'pstyv' AS column_name, count(*) FILTER (WHERE pstyv IS NULL) AS nulls, count(*) FILTER (WHERE trim(pstyv, ' ') = '') AS blanks, count(*) FILTER (WHERE pstyv <> trim(pstyv, ' ')) AS padded, count(*) FILTER (WHERE trim(pstyv, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbap' AS table_name, 'abgru' AS column_name, count(*) FILTER (WHERE abgru IS NULL) AS nulls, count(*) FILTER (WHERE trim(abgru, ' ') = '') AS blanks, count(*) FILTER (WHERE abgru <> trim(abgru, ' ')) AS padded, count(*) FILTER (WHERE trim(abgru, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbap
UNION ALL
SELECT 'vbpa' AS table_name, 'vbeln' AS column_name, count(*) FILTER (WHERE vbeln IS NULL) AS nulls, count(*) FILTER (WHERE trim(vbeln, ' ') = '') AS blanks, count(*) FILTER (WHERE vbeln <> trim(vbeln, ' ')) AS padded, count(*) FILTER (WHERE trim(vbeln, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbpa
UNION ALL
SELECT 'vbpa' AS table_name, 'posnr' AS column_name, count(*) FILTER (WHERE posnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(posnr, ' ') = '') AS blanks, count(*) FILTER (WHERE posnr <> trim(posnr, ' ')) AS padded, count(*) FILTER (WHERE trim(posnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbpa
UNION ALL
SELECT 'vbpa' AS table_name, 'parvw' AS column_name, count(*) FILTER (WHERE parvw IS NULL) AS nulls, count(*) FILTER (WHERE trim(parvw, ' ') = '') AS blanks, count(*) FILTER (WHERE parvw <> trim(parvw, ' ')) AS padded, count(*) FILTER (WHERE trim(parvw, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbpa
UNION ALL
SELECT 'vbpa' AS table_name, 'kunnr' AS column_name, count(*) FILTER (WHERE kunnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(kunnr, ' ') = '') AS blanks, count(*) FILTER (WHERE kunnr <> trim(kunnr, ' ')) AS padded, count(*) FILTER (WHERE trim(kunnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbpa
UNION ALL
SELECT 'vbpa' AS table_name, 'parnr' AS column_name, count(*) FILTER (WHERE parnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(parnr, ' ') = '') AS blanks, count(*) FILTER (WHERE parnr <> trim(parnr, ' ')) AS padded, count(*) FILTER (WHERE trim(parnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbpa
UNION ALL
SELECT 'vbrk' AS table_name, 'vbeln' AS column_name, count(*) FILTER (WHERE vbeln IS NULL) AS nulls, count(*) FILTER (WHERE trim(vbeln, ' ') = '') AS blanks, count(*) FILTER (WHERE vbeln <> trim(vbeln, ' ')) AS padded, count(*) FILTER (WHERE trim(vbeln, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'fkart' AS column_name, count(*) FILTER (WHERE fkart IS NULL) AS nulls, count(*) FILTER (WHERE trim(fkart, ' ') = '') AS blanks, count(*) FILTER (WHERE fkart <> trim(fkart, ' ')) AS padded, count(*) FILTER (WHERE trim(fkart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'fkdat' AS column_name, count(*) FILTER (WHERE fkdat IS NULL) AS nulls, count(*) FILTER (WHERE trim(fkdat, ' ') = '') AS blanks, count(*) FILTER (WHERE fkdat <> trim(fkdat, ' ')) AS padded, count(*) FILTER (WHERE trim(fkdat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(fkdat, ' ') <> '', false) AND trim(fkdat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(fkdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(fkdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(fkdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'vkorg' AS column_name, count(*) FILTER (WHERE vkorg IS NULL) AS nulls, count(*) FILTER (WHERE trim(vkorg, ' ') = '') AS blanks, count(*) FILTER (WHERE vkorg <> trim(vkorg, ' ')) AS padded, count(*) FILTER (WHERE trim(vkorg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'vtweg' AS column_name, count(*) FILTER (WHERE vtweg IS NULL) AS nulls, count(*) FILTER (WHERE trim(vtweg, ' ') = '') AS blanks, count(*) FILTER (WHERE vtweg <> trim(vtweg, ' ')) AS padded, count(*) FILTER (WHERE trim(vtweg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'spart' AS column_name, count(*) FILTER (WHERE spart IS NULL) AS nulls, count(*) FILTER (WHERE trim(spart, ' ') = '') AS blanks, count(*) FILTER (WHERE spart <> trim(spart, ' ')) AS padded, count(*) FILTER (WHERE trim(spart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'kunag' AS column_name, count(*) FILTER (WHERE kunag IS NULL) AS nulls, count(*) FILTER (WHERE trim(kunag, ' ') = '') AS blanks, count(*) FILTER (WHERE kunag <> trim(kunag, ' ')) AS padded, count(*) FILTER (WHERE trim(kunag, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'kunrg' AS column_name, count(*) FILTER (WHERE kunrg IS NULL) AS nulls, count(*) FILTER (WHERE trim(kunrg, ' ') = '') AS blanks, count(*) FILTER (WHERE kunrg <> trim(kunrg, ' ')) AS padded, count(*) FILTER (WHERE trim(kunrg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'netwr' AS column_name, count(*) FILTER (WHERE netwr IS NULL) AS nulls, count(*) FILTER (WHERE trim(netwr, ' ') = '') AS blanks, count(*) FILTER (WHERE netwr <> trim(netwr, ' ')) AS padded, count(*) FILTER (WHERE trim(netwr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(netwr, ' ') <> '', false) AND NOT (regexp_full_match(trim(netwr, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(netwr, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'waerk' AS column_name, count(*) FILTER (WHERE waerk IS NULL) AS nulls, count(*) FILTER (WHERE trim(waerk, ' ') = '') AS blanks, count(*) FILTER (WHERE waerk <> trim(waerk, ' ')) AS padded, count(*) FILTER (WHERE trim(waerk, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'bukrs' AS column_name, count(*) FILTER (WHERE bukrs IS NULL) AS nulls, count(*) FILTER (WHERE trim(bukrs, ' ') = '') AS blanks, count(*) FILTER (WHERE bukrs <> trim(bukrs, ' ')) AS padded, count(*) FILTER (WHERE trim(bukrs, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'vbtyp' AS column_name, count(*) FILTER (WHERE vbtyp IS NULL) AS nulls, count(*) FILTER (WHERE trim(vbtyp, ' ') = '') AS blanks, count(*) FILTER (WHERE vbtyp <> trim(vbtyp, ' ')) AS padded, count(*) FILTER (WHERE trim(vbtyp, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'rfbsk' AS column_name, count(*) FILTER (WHERE rfbsk IS NULL) AS nulls, count(*) FILTER (WHERE trim(rfbsk, ' ') = '') AS blanks, count(*) FILTER (WHERE rfbsk <> trim(rfbsk, ' ')) AS padded, count(*) FILTER (WHERE trim(rfbsk, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'fksto' AS column_name, count(*) FILTER (WHERE fksto IS NULL) AS nulls, count(*) FILTER (WHERE trim(fksto, ' ') = '') AS blanks, count(*) FILTER (WHERE fksto <> trim(fksto, ' ')) AS padded, count(*) FILTER (WHERE trim(fksto, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'sfakn' AS column_name, count(*) FILTER (WHERE sfakn IS NULL) AS nulls, count(*) FILTER (WHERE trim(sfakn, ' ') = '') AS blanks, count(*) FILTER (WHERE sfakn <> trim(sfakn, ' ')) AS padded, count(*) FILTER (WHERE trim(sfakn, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'erdat' AS column_name, count(*) FILTER (WHERE erdat IS NULL) AS nulls, count(*) FILTER (WHERE trim(erdat, ' ') = '') AS blanks, count(*) FILTER (WHERE erdat <> trim(erdat, ' ')) AS padded, count(*) FILTER (WHERE trim(erdat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(erdat, ' ') <> '', false) AND trim(erdat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'erzet' AS column_name, count(*) FILTER (WHERE erzet IS NULL) AS nulls, count(*) FILTER (WHERE trim(erzet, ' ') = '') AS blanks, count(*) FILTER (WHERE erzet <> trim(erzet, ' ')) AS padded, count(*) FILTER (WHERE trim(erzet, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'ernam' AS column_name, count(*) FILTER (WHERE ernam IS NULL) AS nulls, count(*) FILTER (WHERE trim(ernam, ' ') = '') AS blanks, count(*) FILTER (WHERE ernam <> trim(ernam, ' ')) AS padded, count(*) FILTER (WHERE trim(ernam, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrk' AS table_name, 'aedat' AS column_name, count(*) FILTER (WHERE aedat IS NULL) AS nulls, count(*) FILTER (WHERE trim(aedat, ' ') = '') AS blanks, count(*) FILTER (WHERE aedat <> trim(aedat, ' ')) AS padded, count(*) FILTER (WHERE trim(aedat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(aedat, ' ') <> '', false) AND trim(aedat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrk
UNION ALL
SELECT 'vbrp' AS table_name, 'vbeln' AS column_name, count(*) FILTER (WHERE vbeln IS NULL) AS nulls, count(*) FILTER (WHERE trim(vbeln, ' ') = '') AS blanks, count(*) FILTER (WHERE vbeln <> trim(vbeln, ' ')) AS padded, count(*) FILTER (WHERE trim(vbeln, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'posnr' AS column_name, count(*) FILTER (WHERE posnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(posnr, ' ') = '') AS blanks, count(*) FILTER (WHERE posnr <> trim(posnr, ' ')) AS padded, count(*) FILTER (WHERE trim(posnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'matnr' AS column_name, count(*) FILTER (WHERE matnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(matnr, ' ') = '') AS blanks, count(*) FILTER (WHERE matnr <> trim(matnr, ' ')) AS padded, count(*) FILTER (WHERE trim(matnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'arktx' AS column_name, count(*) FILTER (WHERE arktx IS NULL) AS nulls, count(*) FILTER (WHERE trim(arktx, ' ') = '') AS blanks, count(*) FILTER (WHERE arktx <> trim(arktx, ' ')) AS padded, count(*) FILTER (WHERE trim(arktx, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'fkimg' AS column_name, count(*) FILTER (WHERE fkimg IS NULL) AS nulls, count(*) FILTER (WHERE trim(fkimg, ' ') = '') AS blanks, count(*) FILTER (WHERE fkimg <> trim(fkimg, ' ')) AS padded, count(*) FILTER (WHERE trim(fkimg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(fkimg, ' ') <> '', false) AND NOT (regexp_full_match(trim(fkimg, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(fkimg, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'vrkme' AS column_name, count(*) FILTER (WHERE vrkme IS NULL) AS nulls, count(*) FILTER (WHERE trim(vrkme, ' ') = '') AS blanks, count(*) FILTER (WHERE vrkme <> trim(vrkme, ' ')) AS padded, count(*) FILTER (WHERE trim(vrkme, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'netwr' AS column_name, count(*) FILTER (WHERE netwr IS NULL) AS nulls, count(*) FILTER (WHERE trim(netwr, ' ') = '') AS blanks, count(*) FILTER (WHERE netwr <> trim(netwr, ' ')) AS padded, count(*) FILTER (WHERE trim(netwr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(netwr, ' ') <> '', false) AND NOT (regexp_full_match(trim(netwr, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(netwr, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'mwsbp' AS column_name, count(*) FILTER (WHERE mwsbp IS NULL) AS nulls, count(*) FILTER (WHERE trim(mwsbp, ' ') = '') AS blanks, count(*) FILTER (WHERE mwsbp <> trim(mwsbp, ' ')) AS padded, count(*) FILTER (WHERE trim(mwsbp, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(mwsbp, ' ') <> '', false) AND NOT (regexp_full_match(trim(mwsbp, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(mwsbp, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'werks' AS column_name, count(*) FILTER (WHERE werks IS NULL) AS nulls, count(*) FILTER (WHERE trim(werks, ' ') = '') AS blanks, count(*) FILTER (WHERE werks <> trim(werks, ' ')) AS padded, count(*) FILTER (WHERE trim(werks, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'lgort' AS column_name, count(*) FILTER (WHERE lgort IS NULL) AS nulls, count(*) FILTER (WHERE trim(lgort, ' ') = '') AS blanks, count(*) FILTER (WHERE lgort <> trim(lgort, ' ')) AS padded, count(*) FILTER (WHERE trim(lgort, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'matkl' AS column_name, count(*) FILTER (WHERE matkl IS NULL) AS nulls, count(*) FILTER (WHERE trim(matkl, ' ') = '') AS blanks, count(*) FILTER (WHERE matkl <> trim(matkl, ' ')) AS padded, count(*) FILTER (WHERE trim(matkl, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'pstyv' AS column_name, count(*) FILTER (WHERE pstyv IS NULL) AS nulls, count(*) FILTER (WHERE trim(pstyv, ' ') = '') AS blanks, count(*) FILTER (WHERE pstyv <> trim(pstyv, ' ')) AS padded, count(*) FILTER (WHERE trim(pstyv, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'aubel' AS column_name, count(*) FILTER (WHERE aubel IS NULL) AS nulls, count(*) FILTER (WHERE trim(aubel, ' ') = '') AS blanks, count(*) FILTER (WHERE aubel <> trim(aubel, ' ')) AS padded, count(*) FILTER (WHERE trim(aubel, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'aupos' AS column_name, count(*) FILTER (WHERE aupos IS NULL) AS nulls, count(*) FILTER (WHERE trim(aupos, ' ') = '') AS blanks, count(*) FILTER (WHERE aupos <> trim(aupos, ' ')) AS padded, count(*) FILTER (WHERE trim(aupos, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'vgbel' AS column_name, count(*) FILTER (WHERE vgbel IS NULL) AS nulls, count(*) FILTER (WHERE trim(vgbel, ' ') = '') AS blanks, count(*) FILTER (WHERE vgbel <> trim(vgbel, ' ')) AS padded, count(*) FILTER (WHERE trim(vgbel, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'vgpos' AS column_name, count(*) FILTER (WHERE vgpos IS NULL) AS nulls, count(*) FILTER (WHERE trim(vgpos, ' ') = '') AS blanks, count(*) FILTER (WHERE vgpos <> trim(vgpos, ' ')) AS padded, count(*) FILTER (WHERE trim(vgpos, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'vbrp' AS table_name, 'charg' AS column_name, count(*) FILTER (WHERE charg IS NULL) AS nulls, count(*) FILTER (WHERE trim(charg, ' ') = '') AS blanks, count(*) FILTER (WHERE charg <> trim(charg, ' ')) AS padded, count(*) FILTER (WHERE trim(charg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM vbrp
UNION ALL
SELECT 'equi' AS table_name, 'equnr' AS column_name, count(*) FILTER (WHERE equnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(equnr, ' ') = '') AS blanks, count(*) FILTER (WHERE equnr <> trim(equnr, ' ')) AS padded, count(*) FILTER (WHERE trim(equnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'sernr' AS column_name, count(*) FILTER (WHERE sernr IS NULL) AS nulls, count(*) FILTER (WHERE trim(sernr, ' ') = '') AS blanks, count(*) FILTER (WHERE sernr <> trim(sernr, ' ')) AS padded, count(*) FILTER (WHERE trim(sernr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'serge' AS column_name, count(*) FILTER (WHERE serge IS NULL) AS nulls, count(*) FILTER (WHERE trim(serge, ' ') = '') AS blanks, count(*) FILTER (WHERE serge <> trim(serge, ' ')) AS padded, count(*) FILTER (WHERE trim(serge, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'matnr' AS column_name, count(*) FILTER (WHERE matnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(matnr, ' ') = '') AS blanks, count(*) FILTER (WHERE matnr <> trim(matnr, ' ')) AS padded, count(*) FILTER (WHERE trim(matnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'charge' AS column_name, count(*) FILTER (WHERE charge IS NULL) AS nulls, count(*) FILTER (WHERE trim(charge, ' ') = '') AS blanks, count(*) FILTER (WHERE charge <> trim(charge, ' ')) AS padded, count(*) FILTER (WHERE trim(charge, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'eqart' AS column_name, count(*) FILTER (WHERE eqart IS NULL) AS nulls, count(*) FILTER (WHERE trim(eqart, ' ') = '') AS blanks, count(*) FILTER (WHERE eqart <> trim(eqart, ' ')) AS padded, count(*) FILTER (WHERE trim(eqart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'typbz' AS column_name, count(*) FILTER (WHERE typbz IS NULL) AS nulls, count(*) FILTER (WHERE trim(typbz, ' ') = '') AS blanks, count(*) FILTER (WHERE typbz <> trim(typbz, ' ')) AS padded, count(*) FILTER (WHERE trim(typbz, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'herst' AS column_name, count(*) FILTER (WHERE herst IS NULL) AS nulls, count(*) FILTER (WHERE trim(herst, ' ') = '') AS blanks, count(*) FILTER (WHERE herst <> trim(herst, ' ')) AS padded, count(*) FILTER (WHERE trim(herst, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'swerk' AS column_name, count(*) FILTER (WHERE swerk IS NULL) AS nulls, count(*) FILTER (WHERE trim(swerk, ' ') = '') AS blanks, count(*) FILTER (WHERE swerk <> trim(swerk, ' ')) AS padded, count(*) FILTER (WHERE trim(swerk, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'inbdt' AS column_name, count(*) FILTER (WHERE inbdt IS NULL) AS nulls, count(*) FILTER (WHERE trim(inbdt, ' ') = '') AS blanks, count(*) FILTER (WHERE inbdt <> trim(inbdt, ' ')) AS padded, count(*) FILTER (WHERE trim(inbdt, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(inbdt, ' ') <> '', false) AND trim(inbdt, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(inbdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(inbdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(inbdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(inbdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(inbdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'baujj' AS column_name, count(*) FILTER (WHERE baujj IS NULL) AS nulls, count(*) FILTER (WHERE trim(baujj, ' ') = '') AS blanks, count(*) FILTER (WHERE baujj <> trim(baujj, ' ')) AS padded, count(*) FILTER (WHERE trim(baujj, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'erdat' AS column_name, count(*) FILTER (WHERE erdat IS NULL) AS nulls, count(*) FILTER (WHERE trim(erdat, ' ') = '') AS blanks, count(*) FILTER (WHERE erdat <> trim(erdat, ' ')) AS padded, count(*) FILTER (WHERE trim(erdat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(erdat, ' ') <> '', false) AND trim(erdat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'aedat' AS column_name, count(*) FILTER (WHERE aedat IS NULL) AS nulls, count(*) FILTER (WHERE trim(aedat, ' ') = '') AS blanks, count(*) FILTER (WHERE aedat <> trim(aedat, ' ')) AS padded, count(*) FILTER (WHERE trim(aedat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(aedat, ' ') <> '', false) AND trim(aedat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'equi' AS table_name, 'lvorm' AS column_name, count(*) FILTER (WHERE lvorm IS NULL) AS nulls, count(*) FILTER (WHERE trim(lvorm, ' ') = '') AS blanks, count(*) FILTER (WHERE lvorm <> trim(lvorm, ' ')) AS padded, count(*) FILTER (WHERE trim(lvorm, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM equi
UNION ALL
SELECT 'ar_items' AS table_name, 'bukrs' AS column_name, count(*) FILTER (WHERE bukrs IS NULL) AS nulls, count(*) FILTER (WHERE trim(bukrs, ' ') = '') AS blanks, count(*) FILTER (WHERE bukrs <> trim(bukrs, ' ')) AS padded, count(*) FILTER (WHERE trim(bukrs, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'kunnr' AS column_name, count(*) FILTER (WHERE kunnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(kunnr, ' ') = '') AS blanks, count(*) FILTER (WHERE kunnr <> trim(kunnr, ' ')) AS padded, count(*) FILTER (WHERE trim(kunnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'belnr' AS column_name, count(*) FILTER (WHERE belnr IS NULL) AS nulls, count(*) FILTER (WHERE trim(belnr, ' ') = '') AS blanks, count(*) FILTER (WHERE belnr <> trim(belnr, ' ')) AS padded, count(*) FILTER (WHERE trim(belnr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'gjahr' AS column_name, count(*) FILTER (WHERE gjahr IS NULL) AS nulls, count(*) FILTER (WHERE trim(gjahr, ' ') = '') AS blanks, count(*) FILTER (WHERE gjahr <> trim(gjahr, ' ')) AS padded, count(*) FILTER (WHERE trim(gjahr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'buzei' AS column_name, count(*) FILTER (WHERE buzei IS NULL) AS nulls, count(*) FILTER (WHERE trim(buzei, ' ') = '') AS blanks, count(*) FILTER (WHERE buzei <> trim(buzei, ' ')) AS padded, count(*) FILTER (WHERE trim(buzei, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'blart' AS column_name, count(*) FILTER (WHERE blart IS NULL) AS nulls, count(*) FILTER (WHERE trim(blart, ' ') = '') AS blanks, count(*) FILTER (WHERE blart <> trim(blart, ' ')) AS padded, count(*) FILTER (WHERE trim(blart, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'budat' AS column_name, count(*) FILTER (WHERE budat IS NULL) AS nulls, count(*) FILTER (WHERE trim(budat, ' ') = '') AS blanks, count(*) FILTER (WHERE budat <> trim(budat, ' ')) AS padded, count(*) FILTER (WHERE trim(budat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(budat, ' ') <> '', false) AND trim(budat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(budat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(budat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(budat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(budat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(budat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'bldat' AS column_name, count(*) FILTER (WHERE bldat IS NULL) AS nulls, count(*) FILTER (WHERE trim(bldat, ' ') = '') AS blanks, count(*) FILTER (WHERE bldat <> trim(bldat, ' ')) AS padded, count(*) FILTER (WHERE trim(bldat, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(bldat, ' ') <> '', false) AND trim(bldat, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(bldat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(bldat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(bldat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(bldat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(bldat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'waers' AS column_name, count(*) FILTER (WHERE waers IS NULL) AS nulls, count(*) FILTER (WHERE trim(waers, ' ') = '') AS blanks, count(*) FILTER (WHERE waers <> trim(waers, ' ')) AS padded, count(*) FILTER (WHERE trim(waers, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'dmbtr' AS column_name, count(*) FILTER (WHERE dmbtr IS NULL) AS nulls, count(*) FILTER (WHERE trim(dmbtr, ' ') = '') AS blanks, count(*) FILTER (WHERE dmbtr <> trim(dmbtr, ' ')) AS padded, count(*) FILTER (WHERE trim(dmbtr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(dmbtr, ' ') <> '', false) AND NOT (regexp_full_match(trim(dmbtr, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(dmbtr, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'wrbtr' AS column_name, count(*) FILTER (WHERE wrbtr IS NULL) AS nulls, count(*) FILTER (WHERE trim(wrbtr, ' ') = '') AS blanks, count(*) FILTER (WHERE wrbtr <> trim(wrbtr, ' ')) AS padded, count(*) FILTER (WHERE trim(wrbtr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, count(*) FILTER (WHERE coalesce(trim(wrbtr, ' ') <> '', false) AND NOT (regexp_full_match(trim(wrbtr, ' '), '-?[0-9]+(\.[0-9]+)?') OR regexp_full_match(trim(wrbtr, ' '), '[0-9]+(\.[0-9]+)?-'))) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'shkzg' AS column_name, count(*) FILTER (WHERE shkzg IS NULL) AS nulls, count(*) FILTER (WHERE trim(shkzg, ' ') = '') AS blanks, count(*) FILTER (WHERE shkzg <> trim(shkzg, ' ')) AS padded, count(*) FILTER (WHERE trim(shkzg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'zfbdt' AS column_name, count(*) FILTER (WHERE zfbdt IS NULL) AS nulls, count(*) FILTER (WHERE trim(zfbdt, ' ') = '') AS blanks, count(*) FILTER (WHERE zfbdt <> trim(zfbdt, ' ')) AS padded, count(*) FILTER (WHERE trim(zfbdt, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(zfbdt, ' ') <> '', false) AND trim(zfbdt, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(zfbdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(zfbdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(zfbdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(zfbdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(zfbdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'zbd1t' AS column_name, count(*) FILTER (WHERE zbd1t IS NULL) AS nulls, count(*) FILTER (WHERE trim(zbd1t, ' ') = '') AS blanks, count(*) FILTER (WHERE zbd1t <> trim(zbd1t, ' ')) AS padded, count(*) FILTER (WHERE trim(zbd1t, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'zbd2t' AS column_name, count(*) FILTER (WHERE zbd2t IS NULL) AS nulls, count(*) FILTER (WHERE trim(zbd2t, ' ') = '') AS blanks, count(*) FILTER (WHERE zbd2t <> trim(zbd2t, ' ')) AS padded, count(*) FILTER (WHERE trim(zbd2t, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'zbd3t' AS column_name, count(*) FILTER (WHERE zbd3t IS NULL) AS nulls, count(*) FILTER (WHERE trim(zbd3t, ' ') = '') AS blanks, count(*) FILTER (WHERE zbd3t <> trim(zbd3t, ' ')) AS padded, count(*) FILTER (WHERE trim(zbd3t, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'rebzg' AS column_name, count(*) FILTER (WHERE rebzg IS NULL) AS nulls, count(*) FILTER (WHERE trim(rebzg, ' ') = '') AS blanks, count(*) FILTER (WHERE rebzg <> trim(rebzg, ' ')) AS padded, count(*) FILTER (WHERE trim(rebzg, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'vbeln' AS column_name, count(*) FILTER (WHERE vbeln IS NULL) AS nulls, count(*) FILTER (WHERE trim(vbeln, ' ') = '') AS blanks, count(*) FILTER (WHERE vbeln <> trim(vbeln, ' ')) AS padded, count(*) FILTER (WHERE trim(vbeln, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'zuonr' AS column_name, count(*) FILTER (WHERE zuonr IS NULL) AS nulls, count(*) FILTER (WHERE trim(zuonr, ' ') = '') AS blanks, count(*) FILTER (WHERE zuonr <> trim(zuonr, ' ')) AS padded, count(*) FILTER (WHERE trim(zuonr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'sgtxt' AS column_name, count(*) FILTER (WHERE sgtxt IS NULL) AS nulls, count(*) FILTER (WHERE trim(sgtxt, ' ') = '') AS blanks, count(*) FILTER (WHERE sgtxt <> trim(sgtxt, ' ')) AS padded, count(*) FILTER (WHERE trim(sgtxt, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'augdt' AS column_name, count(*) FILTER (WHERE augdt IS NULL) AS nulls, count(*) FILTER (WHERE trim(augdt, ' ') = '') AS blanks, count(*) FILTER (WHERE augdt <> trim(augdt, ' ')) AS padded, count(*) FILTER (WHERE trim(augdt, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(augdt, ' ') <> '', false) AND trim(augdt, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'ar_items' AS table_name, 'augbl' AS column_name, count(*) FILTER (WHERE augbl IS NULL) AS nulls, count(*) FILTER (WHERE trim(augbl, ' ') = '') AS blanks, count(*) FILTER (WHERE augbl <> trim(augbl, ' ')) AS padded, count(*) FILTER (WHERE trim(augbl, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM ar_items
UNION ALL
SELECT 'change_log' AS table_name, 'objectclas' AS column_name, count(*) FILTER (WHERE objectclas IS NULL) AS nulls, count(*) FILTER (WHERE trim(objectclas, ' ') = '') AS blanks, count(*) FILTER (WHERE objectclas <> trim(objectclas, ' ')) AS padded, count(*) FILTER (WHERE trim(objectclas, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'objectid' AS column_name, count(*) FILTER (WHERE objectid IS NULL) AS nulls, count(*) FILTER (WHERE trim(objectid, ' ') = '') AS blanks, count(*) FILTER (WHERE objectid <> trim(objectid, ' ')) AS padded, count(*) FILTER (WHERE trim(objectid, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'changenr' AS column_name, count(*) FILTER (WHERE changenr IS NULL) AS nulls, count(*) FILTER (WHERE trim(changenr, ' ') = '') AS blanks, count(*) FILTER (WHERE changenr <> trim(changenr, ' ')) AS padded, count(*) FILTER (WHERE trim(changenr, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'username' AS column_name, count(*) FILTER (WHERE username IS NULL) AS nulls, count(*) FILTER (WHERE trim(username, ' ') = '') AS blanks, count(*) FILTER (WHERE username <> trim(username, ' ')) AS padded, count(*) FILTER (WHERE trim(username, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'udate' AS column_name, count(*) FILTER (WHERE udate IS NULL) AS nulls, count(*) FILTER (WHERE trim(udate, ' ') = '') AS blanks, count(*) FILTER (WHERE udate <> trim(udate, ' ')) AS padded, count(*) FILTER (WHERE trim(udate, ' ') IN ('00000000', '99991231')) AS sentinels, count(*) FILTER (WHERE coalesce(trim(udate, ' ') <> '', false) AND trim(udate, ' ') NOT IN ('00000000', '99991231') AND (nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31')) IS NULL) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'utime' AS column_name, count(*) FILTER (WHERE utime IS NULL) AS nulls, count(*) FILTER (WHERE trim(utime, ' ') = '') AS blanks, count(*) FILTER (WHERE utime <> trim(utime, ' ')) AS padded, count(*) FILTER (WHERE trim(utime, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'tcode' AS column_name, count(*) FILTER (WHERE tcode IS NULL) AS nulls, count(*) FILTER (WHERE trim(tcode, ' ') = '') AS blanks, count(*) FILTER (WHERE tcode <> trim(tcode, ' ')) AS padded, count(*) FILTER (WHERE trim(tcode, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'tabname' AS column_name, count(*) FILTER (WHERE tabname IS NULL) AS nulls, count(*) FILTER (WHERE trim(tabname, ' ') = '') AS blanks, count(*) FILTER (WHERE tabname <> trim(tabname, ' ')) AS padded, count(*) FILTER (WHERE trim(tabname, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'tabkey' AS column_name, count(*) FILTER (WHERE tabkey IS NULL) AS nulls, count(*) FILTER (WHERE trim(tabkey, ' ') = '') AS blanks, count(*) FILTER (WHERE tabkey <> trim(tabkey, ' ')) AS padded, count(*) FILTER (WHERE trim(tabkey, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'fname' AS column_name, count(*) FILTER (WHERE fname IS NULL) AS nulls, count(*) FILTER (WHERE trim(fname, ' ') = '') AS blanks, count(*) FILTER (WHERE fname <> trim(fname, ' ')) AS padded, count(*) FILTER (WHERE trim(fname, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'chngind' AS column_name, count(*) FILTER (WHERE chngind IS NULL) AS nulls, count(*) FILTER (WHERE trim(chngind, ' ') = '') AS blanks, count(*) FILTER (WHERE chngind <> trim(chngind, ' ')) AS padded, count(*) FILTER (WHERE trim(chngind, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'value_new' AS column_name, count(*) FILTER (WHERE value_new IS NULL) AS nulls, count(*) FILTER (WHERE trim(value_new, ' ') = '') AS blanks, count(*) FILTER (WHERE value_new <> trim(value_new, ' ')) AS padded, count(*) FILTER (WHERE trim(value_new, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
UNION ALL
SELECT 'change_log' AS table_name, 'value_old' AS column_name, count(*) FILTER (WHERE value_old IS NULL) AS nulls, count(*) FILTER (WHERE trim(value_old, ' ') = '') AS blanks, count(*) FILTER (WHERE value_old <> trim(value_old, ' ')) AS padded, count(*) FILTER (WHERE trim(value_old, ' ') IN ('00000000', '99991231')) AS sentinels, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS bad_amounts FROM change_log
