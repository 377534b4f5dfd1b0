-- Reference result of bronze sales order load in DuckDB SQL.
WITH so_hdr AS (
  SELECT * FROM (SELECT vbeln, auart, vkorg, vtweg, spart, kunnr, waerk, audat, erdat, aedat, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, auart DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunnr DESC NULLS LAST, waerk DESC NULLS LAST, audat DESC NULLS LAST, erdat DESC NULLS LAST, aedat DESC NULLS LAST) AS rn FROM vbak) WHERE rn = 1),
so_itm AS (
  SELECT * FROM (SELECT vbeln, posnr, matnr, arktx, kwmeng, netwr, abgru, werks, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, kwmeng DESC NULLS LAST, netwr DESC NULLS LAST, abgru DESC NULLS LAST, werks DESC NULLS LAST) AS rn FROM vbap) WHERE rn = 1),
so_seller AS (SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln),
bronze_so AS (
  SELECT i.vbeln, i.posnr, h.auart, h.vkorg, h.vtweg, h.spart, h.kunnr, i.matnr, i.arktx, i.kwmeng, i.netwr, h.waerk,
    h.audat, i.abgru, i.werks, coalesce(s.parnr, '') AS parnr, h.erdat, TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'sales_order' AS _source
  FROM so_itm i JOIN so_hdr h ON i.vbeln = h.vbeln LEFT JOIN so_seller s ON i.vbeln = s.vbeln)
SELECT * FROM bronze_so
