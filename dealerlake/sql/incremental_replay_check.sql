-- Reference result of incremental replay check in DuckDB SQL.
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
a_bill_hdr AS (
  SELECT * FROM (
    SELECT vbeln, fkart, fkdat, vkorg, vtweg, spart, kunag, kunrg, netwr, waerk, bukrs, vbtyp, rfbsk, fksto, sfakn, erdat, aedat, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
      coalesce(trim(fksto, ' ') = 'X', false) DESC, fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, erdat DESC NULLS LAST, aedat DESC NULLS LAST) AS rn
    FROM vbrk WHERE nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') IS NULL OR nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') < DATE '2024-07-01') WHERE rn = 1),
a_bill_itm AS (
  SELECT * FROM (
    SELECT vbeln, posnr, matnr, arktx, fkimg, vrkme, netwr, mwsbp, werks, matkl, pstyv, aubel, charg, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, fkimg DESC NULLS LAST, vrkme DESC NULLS LAST, netwr DESC NULLS LAST, mwsbp DESC NULLS LAST, werks DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, aubel DESC NULLS LAST, charg DESC NULLS LAST) AS rn
    FROM vbrp) WHERE rn = 1),
a_bill_seller AS (
  SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln),
a_bronze_billing AS (
  SELECT i.vbeln, i.posnr, h.fkart, h.fkdat, h.vkorg, h.vtweg, h.spart, h.kunag, h.kunrg, h.netwr AS netwr_h, h.waerk,
    h.bukrs, h.vbtyp, h.rfbsk, h.fksto, h.sfakn, i.matnr, i.arktx, i.fkimg, i.vrkme, i.netwr AS netwr_i, i.mwsbp,
    i.werks, i.matkl, i.pstyv, i.aubel, i.charg, coalesce(s.parnr, '') AS parnr, h.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'billing' AS _source, nullif((CASE WHEN trim(h.aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(h.aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(h.aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(h.aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(h.aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS _vd, coalesce(trim(h.fksto, ' ') = 'X', false) AS _vx
  FROM a_bill_itm i JOIN a_bill_hdr h ON i.vbeln = h.vbeln LEFT JOIN a_bill_seller s ON i.vbeln = s.vbeln),
b_bill_hdr AS (
  SELECT * FROM (
    SELECT vbeln, fkart, fkdat, vkorg, vtweg, spart, kunag, kunrg, netwr, waerk, bukrs, vbtyp, rfbsk, fksto, sfakn, erdat, aedat, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
      coalesce(trim(fksto, ' ') = 'X', false) DESC, fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, erdat DESC NULLS LAST, aedat DESC NULLS LAST) AS rn
    FROM vbrk WHERE nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') IS NULL OR nullif((CASE WHEN trim(erdat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(erdat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(erdat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') >= DATE '2024-07-01') WHERE rn = 1),
b_bill_itm AS (
  SELECT * FROM (
    SELECT vbeln, posnr, matnr, arktx, fkimg, vrkme, netwr, mwsbp, werks, matkl, pstyv, aubel, charg, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, fkimg DESC NULLS LAST, vrkme DESC NULLS LAST, netwr DESC NULLS LAST, mwsbp DESC NULLS LAST, werks DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, aubel DESC NULLS LAST, charg DESC NULLS LAST) AS rn
    FROM vbrp) WHERE rn = 1),
b_bill_seller AS (
  SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln),
b_bronze_billing AS (
  SELECT i.vbeln, i.posnr, h.fkart, h.fkdat, h.vkorg, h.vtweg, h.spart, h.kunag, h.kunrg, h.netwr AS netwr_h, h.waerk,
    h.bukrs, h.vbtyp, h.rfbsk, h.fksto, h.sfakn, i.matnr, i.arktx, i.fkimg, i.vrkme, i.netwr AS netwr_i, i.mwsbp,
    i.werks, i.matkl, i.pstyv, i.aubel, i.charg, coalesce(s.parnr, '') AS parnr, h.erdat,
    TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'billing' AS _source, nullif((CASE WHEN trim(h.aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(h.aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(h.aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(h.aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(h.aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS _vd, coalesce(trim(h.fksto, ' ') = 'X', false) AS _vx
  FROM b_bill_itm i JOIN b_bill_hdr h ON i.vbeln = h.vbeln LEFT JOIN b_bill_seller s ON i.vbeln = s.vbeln),
run_b AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY _vd DESC NULLS LAST, _vx DESC, fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr_h DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, matnr DESC NULLS LAST, arktx DESC NULLS LAST, fkimg DESC NULLS LAST, vrkme DESC NULLS LAST, netwr_i DESC NULLS LAST, mwsbp DESC NULLS LAST, werks DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, aubel DESC NULLS LAST, charg DESC NULLS LAST, parnr DESC NULLS LAST, erdat DESC NULLS LAST) AS rn
    FROM (SELECT * FROM a_bronze_billing UNION ALL SELECT * FROM b_bronze_billing UNION ALL SELECT * FROM b_bronze_billing))
  WHERE rn = 1)
SELECT coalesce(a.vbeln, b.vbeln) AS vbeln, coalesce(a.posnr, b.posnr) AS posnr,
  CASE WHEN b.vbeln IS NULL THEN 'A' WHEN a.vbeln IS NULL THEN 'B' ELSE 'both-differ' END AS side
FROM bronze_billing a FULL OUTER JOIN run_b b ON a.vbeln = b.vbeln AND a.posnr = b.posnr
WHERE a.vbeln IS NULL OR b.vbeln IS NULL OR a.fkart IS DISTINCT FROM b.fkart OR a.fkdat IS DISTINCT FROM b.fkdat OR a.vkorg IS DISTINCT FROM b.vkorg OR a.vtweg IS DISTINCT FROM b.vtweg OR a.spart IS DISTINCT FROM b.spart OR a.kunag IS DISTINCT FROM b.kunag OR a.kunrg IS DISTINCT FROM b.kunrg OR a.netwr_h IS DISTINCT FROM b.netwr_h OR a.waerk IS DISTINCT FROM b.waerk OR a.bukrs IS DISTINCT FROM b.bukrs OR a.vbtyp IS DISTINCT FROM b.vbtyp OR a.rfbsk IS DISTINCT FROM b.rfbsk OR a.fksto IS DISTINCT FROM b.fksto OR a.sfakn IS DISTINCT FROM b.sfakn OR a.matnr IS DISTINCT FROM b.matnr OR a.arktx IS DISTINCT FROM b.arktx OR a.fkimg IS DISTINCT FROM b.fkimg OR a.vrkme IS DISTINCT FROM b.vrkme OR a.netwr_i IS DISTINCT FROM b.netwr_i OR a.mwsbp IS DISTINCT FROM b.mwsbp OR a.werks IS DISTINCT FROM b.werks OR a.matkl IS DISTINCT FROM b.matkl OR a.pstyv IS DISTINCT FROM b.pstyv OR a.aubel IS DISTINCT FROM b.aubel OR a.charg IS DISTINCT FROM b.charg OR a.parnr IS DISTINCT FROM b.parnr OR a.erdat IS DISTINCT FROM b.erdat
