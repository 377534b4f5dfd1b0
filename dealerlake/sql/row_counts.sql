-- Reference result of row counts in DuckDB SQL.
SELECT 'kna1' AS table_name, (SELECT count(*) FROM kna1) AS rows_read, (SELECT count(*) FROM kna1 WHERE NOT (kunnr IS NULL AND name1 IS NULL AND name2 IS NULL AND stcd1 IS NULL AND stcd2 IS NULL AND ktokd IS NULL AND land1 IS NULL AND regio IS NULL AND spras IS NULL AND brsch IS NULL AND kukla IS NULL AND erdat IS NULL AND ernam IS NULL AND loevm IS NULL AND adrnr IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM kna1)) AS rows_distinct
UNION ALL
SELECT 'adrc' AS table_name, (SELECT count(*) FROM adrc) AS rows_read, (SELECT count(*) FROM adrc WHERE NOT (addrnumber IS NULL AND date_from IS NULL AND nation IS NULL AND street IS NULL AND house_num1 IS NULL AND city1 IS NULL AND city2 IS NULL AND post_code1 IS NULL AND region IS NULL AND country IS NULL AND tel_number IS NULL AND fax_number IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM adrc)) AS rows_distinct
UNION ALL
SELECT 'mara' AS table_name, (SELECT count(*) FROM mara) AS rows_read, (SELECT count(*) FROM mara WHERE NOT (matnr IS NULL AND mtart IS NULL AND matkl IS NULL AND spart IS NULL AND prdha IS NULL AND mfrnr IS NULL AND mfrpn IS NULL AND meins IS NULL AND brgew IS NULL AND ntgew IS NULL AND gewei IS NULL AND lvorm IS NULL AND ersda IS NULL AND laeda IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM mara)) AS rows_distinct
UNION ALL
SELECT 'makt' AS table_name, (SELECT count(*) FROM makt) AS rows_read, (SELECT count(*) FROM makt WHERE NOT (matnr IS NULL AND spras IS NULL AND maktx IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM makt)) AS rows_distinct
UNION ALL
SELECT 'vbak' AS table_name, (SELECT count(*) FROM vbak) AS rows_read, (SELECT count(*) FROM vbak WHERE NOT (vbeln IS NULL AND erdat IS NULL AND erzet IS NULL AND ernam IS NULL AND audat IS NULL AND auart IS NULL AND vkorg IS NULL AND vtweg IS NULL AND spart IS NULL AND vkbur IS NULL AND vkgrp IS NULL AND kunnr IS NULL AND netwr IS NULL AND waerk IS NULL AND aedat IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM vbak)) AS rows_distinct
UNION ALL
SELECT 'vbap' AS table_name, (SELECT count(*) FROM vbap) AS rows_read, (SELECT count(*) FROM vbap WHERE NOT (vbeln IS NULL AND posnr IS NULL AND matnr IS NULL AND arktx IS NULL AND kwmeng IS NULL AND vrkme IS NULL AND netwr IS NULL AND werks IS NULL AND lgort IS NULL AND matkl IS NULL AND pstyv IS NULL AND abgru IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM vbap)) AS rows_distinct
UNION ALL
SELECT 'vbpa' AS table_name, (SELECT count(*) FROM vbpa) AS rows_read, (SELECT count(*) FROM vbpa WHERE NOT (vbeln IS NULL AND posnr IS NULL AND parvw IS NULL AND kunnr IS NULL AND parnr IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM vbpa)) AS rows_distinct
UNION ALL
SELECT 'vbrk' AS table_name, (SELECT count(*) FROM vbrk) AS rows_read, (SELECT count(*) FROM vbrk WHERE NOT (vbeln IS NULL AND fkart IS NULL AND fkdat IS NULL AND vkorg IS NULL AND vtweg IS NULL AND spart IS NULL AND kunag IS NULL AND kunrg IS NULL AND netwr IS NULL AND waerk IS NULL AND bukrs IS NULL AND vbtyp IS NULL AND rfbsk IS NULL AND fksto IS NULL AND sfakn IS NULL AND erdat IS NULL AND erzet IS NULL AND ernam IS NULL AND aedat IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM vbrk)) AS rows_distinct
UNION ALL
SELECT 'vbrp' AS table_name, (SELECT count(*) FROM vbrp) AS rows_read, (SELECT count(*) FROM vbrp WHERE NOT (vbeln IS NULL AND posnr IS NULL AND matnr IS NULL AND arktx IS NULL AND fkimg IS NULL AND vrkme IS NULL AND netwr IS NULL AND mwsbp IS NULL AND werks IS NULL AND lgort IS NULL AND matkl IS NULL AND pstyv IS NULL AND aubel IS NULL AND aupos IS NULL AND vgbel IS NULL AND vgpos IS NULL AND charg IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM vbrp)) AS rows_distinct
UNION ALL
SELECT 'equi' AS table_name, (SELECT count(*) FROM equi) AS rows_read, (SELECT count(*) FROM equi WHERE NOT (equnr IS NULL AND sernr IS NULL AND serge IS NULL AND matnr IS NULL AND charge IS NULL AND eqart IS NULL AND typbz IS NULL AND herst IS NULL AND swerk IS NULL AND inbdt IS NULL AND baujj IS NULL AND erdat IS NULL AND aedat IS NULL AND lvorm IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM equi)) AS rows_distinct
UNION ALL
SELECT 'ar_items' AS table_name, (SELECT count(*) FROM ar_items) AS rows_read, (SELECT count(*) FROM ar_items WHERE NOT (bukrs IS NULL AND kunnr IS NULL AND belnr IS NULL AND gjahr IS NULL AND buzei IS NULL AND blart IS NULL AND budat IS NULL AND bldat IS NULL AND waers IS NULL AND dmbtr IS NULL AND wrbtr IS NULL AND shkzg IS NULL AND zfbdt IS NULL AND zbd1t IS NULL AND zbd2t IS NULL AND zbd3t IS NULL AND rebzg IS NULL AND vbeln IS NULL AND zuonr IS NULL AND sgtxt IS NULL AND augdt IS NULL AND augbl IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM ar_items)) AS rows_distinct
UNION ALL
SELECT 'change_log' AS table_name, (SELECT count(*) FROM change_log) AS rows_read, (SELECT count(*) FROM change_log WHERE NOT (objectclas IS NULL AND objectid IS NULL AND changenr IS NULL AND username IS NULL AND udate IS NULL AND utime IS NULL AND tcode IS NULL AND tabname IS NULL AND tabkey IS NULL AND fname IS NULL AND chngind IS NULL AND value_new IS NULL AND value_old IS NULL)) AS rows_clean, (SELECT count(*) FROM (SELECT DISTINCT * FROM change_log)) AS rows_distinct
