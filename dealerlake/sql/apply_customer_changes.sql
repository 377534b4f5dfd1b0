-- Reference result of apply customer changes in DuckDB SQL.
WITH ch AS (SELECT DISTINCT * FROM change_log WHERE trim(objectclas, ' ') = 'DEBI' AND objectid IN (SELECT kunnr FROM kna1)),
last AS (SELECT objectid, changenr FROM (SELECT objectid, changenr, row_number() OVER (PARTITION BY objectid ORDER BY nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, utime DESC NULLS LAST, changenr DESC NULLS LAST) rn FROM ch) WHERE rn = 1),
removed AS (SELECT DISTINCT l.objectid FROM last l JOIN ch ON ch.objectid = l.objectid AND ch.changenr = l.changenr WHERE trim(ch.chngind, ' ') = 'D')
SELECT k.kunnr, CASE WHEN EXISTS (SELECT 1 FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'NAME1' AND objectid = k.kunnr) THEN (SELECT value_new FROM (SELECT objectid, value_new, row_number() OVER (PARTITION BY objectid ORDER BY nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, utime DESC NULLS LAST, changenr DESC NULLS LAST, value_new DESC NULLS LAST) rn FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'NAME1') WHERE rn = 1 AND objectid = k.kunnr) ELSE k.name1 END AS name1, k.name2, CASE WHEN EXISTS (SELECT 1 FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'STCD1' AND objectid = k.kunnr) THEN (SELECT value_new FROM (SELECT objectid, value_new, row_number() OVER (PARTITION BY objectid ORDER BY nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, utime DESC NULLS LAST, changenr DESC NULLS LAST, value_new DESC NULLS LAST) rn FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'STCD1') WHERE rn = 1 AND objectid = k.kunnr) ELSE k.stcd1 END AS stcd1, k.stcd2, k.ktokd, k.land1, CASE WHEN EXISTS (SELECT 1 FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'REGIO' AND objectid = k.kunnr) THEN (SELECT value_new FROM (SELECT objectid, value_new, row_number() OVER (PARTITION BY objectid ORDER BY nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, utime DESC NULLS LAST, changenr DESC NULLS LAST, value_new DESC NULLS LAST) rn FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'REGIO') WHERE rn = 1 AND objectid = k.kunnr) ELSE k.regio END AS regio, k.spras, k.brsch, k.kukla, k.erdat, k.ernam, CASE WHEN EXISTS (SELECT 1 FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'LOEVM' AND objectid = k.kunnr) THEN (SELECT value_new FROM (SELECT objectid, value_new, row_number() OVER (PARTITION BY objectid ORDER BY nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, utime DESC NULLS LAST, changenr DESC NULLS LAST, value_new DESC NULLS LAST) rn FROM ch WHERE trim(chngind, ' ') = 'U' AND upper(trim(fname, ' ')) = 'LOEVM') WHERE rn = 1 AND objectid = k.kunnr) ELSE k.loevm END AS loevm, k.adrnr
FROM kna1 k WHERE k.kunnr NOT IN (SELECT objectid FROM removed)
