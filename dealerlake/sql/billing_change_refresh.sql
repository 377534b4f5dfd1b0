-- Reference result of billing change refresh in DuckDB SQL.
WITH bill_hdr AS (
  SELECT * FROM (
    SELECT vbeln, fkart, fkdat, vkorg, vtweg, spart, kunag, kunrg, netwr, waerk, bukrs, vbtyp, rfbsk, fksto, sfakn, erdat, aedat, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
      coalesce(trim(fksto, ' ') = 'X', false) DESC, fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, erdat DESC NULLS LAST, aedat DESC NULLS LAST) AS rn
    FROM vbrk ) WHERE rn = 1),
bill_itm AS (
  SELECT * FROM (
    SELECT vbeln, posnr, matnr, arktx, fkimg, vrkme, netwr, mwsbp, werks, matkl, pstyv, aubel, charg, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, fkimg DESC NULLS LAST, vrkme DESC NULLS LAST, netwr DESC NULLS LAST, mwsbp DESC NULLS LAST, werks DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, aubel DESC NULLS LAST, charg DESC NULLS LAST) AS rn
    FROM vbrp) WHERE rn = 1),
bill_seller AS (
  SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln),
bronze_billing AS (
  SELECT i.vbeln, i.posnr, h.fkart, h.fkdat, h.vkorg, h.vtweg, h.spart, h.kunag, h.kunrg, h.netwr AS netwr_h, h.waerk,
    h.bukrs, h.vbtyp, h.rfbsk, h.fksto, h.sfakn, i.matnr, i.arktx, i.fkimg, i.vrkme, i.netwr AS netwr_i, i.mwsbp,
    i.werks, i.matkl, i.pstyv, i.aubel, i.charg, coalesce(s.parnr, '') AS parnr, h.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'billing' AS _source
  FROM bill_itm i JOIN bill_hdr h ON i.vbeln = h.vbeln LEFT JOIN bill_seller s ON i.vbeln = s.vbeln),
w_bill_hdr AS (
  SELECT * FROM (
    SELECT vbeln, fkart, fkdat, vkorg, vtweg, spart, kunag, kunrg, netwr, waerk, bukrs, vbtyp, rfbsk, fksto, sfakn, erdat, aedat, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
      coalesce(trim(fksto, ' ') = 'X', false) DESC, fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, erdat DESC NULLS LAST, aedat DESC NULLS LAST) AS rn
    FROM vbrk WHERE nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') IS NULL OR nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') >= DATE '2025-01-01') WHERE rn = 1),
w_bill_itm AS (
  SELECT * FROM (
    SELECT vbeln, posnr, matnr, arktx, fkimg, vrkme, netwr, mwsbp, werks, matkl, pstyv, aubel, charg, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, fkimg DESC NULLS LAST, vrkme DESC NULLS LAST, netwr DESC NULLS LAST, mwsbp DESC NULLS LAST, werks DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, aubel DESC NULLS LAST, charg DESC NULLS LAST) AS rn
    FROM vbrp) WHERE rn = 1),
w_bill_seller AS (
  SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln),
w_bronze_billing AS (
  SELECT i.vbeln, i.posnr, h.fkart, h.fkdat, h.vkorg, h.vtweg, h.spart, h.kunag, h.kunrg, h.netwr AS netwr_h, h.waerk,
    h.bukrs, h.vbtyp, h.rfbsk, h.fksto, h.sfakn, i.matnr, i.arktx, i.fkimg, i.vrkme, i.netwr AS netwr_i, i.mwsbp,
    i.werks, i.matkl, i.pstyv, i.aubel, i.charg, coalesce(s.parnr, '') AS parnr, h.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'billing' AS _source
  FROM w_bill_itm i JOIN w_bill_hdr h ON i.vbeln = h.vbeln LEFT JOIN w_bill_seller s ON i.vbeln = s.vbeln),
changed AS (SELECT DISTINCT trim(objectid, ' ') AS vbeln FROM change_log
  WHERE trim(objectclas, ' ') = 'FAKTBELEG' AND (nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') IS NULL OR nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') >= DATE '2025-01-01')),
fresh AS (SELECT * FROM bronze_billing WHERE vbeln IN (SELECT vbeln FROM changed))
SELECT * FROM w_bronze_billing WHERE vbeln NOT IN (SELECT DISTINCT vbeln FROM fresh)
UNION ALL SELECT * FROM fresh
