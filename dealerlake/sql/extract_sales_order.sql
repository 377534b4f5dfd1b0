-- Reference result of extract sales order in DuckDB SQL.
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, erdat DESC NULLS LAST, erzet DESC NULLS LAST, ernam DESC NULLS LAST, audat DESC NULLS LAST, auart DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, vkbur DESC NULLS LAST, vkgrp DESC NULLS LAST, kunnr DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, aedat DESC NULLS LAST) rn FROM vbak) WHERE rn = 1),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, kwmeng DESC NULLS LAST, vrkme DESC NULLS LAST, netwr DESC NULLS LAST, werks DESC NULLS LAST, lgort DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, abgru DESC NULLS LAST) rn FROM vbap) WHERE rn = 1),
s AS (SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln)
SELECT i.vbeln AS SalesOrder, i.posnr AS SalesOrderItem, i.matnr AS Material, i.arktx AS ItemDescription, i.kwmeng AS OrderQty, i.vrkme AS SalesUnit, i.netwr AS NetValueItem, i.werks AS Plant, i.lgort AS StorageLocation, i.matkl AS MaterialGroup, i.pstyv AS ItemCategory, i.abgru AS RejectionReason, h.auart AS OrderType, h.vkorg AS SalesOrg, h.vtweg AS DistChannel, h.spart AS Division, h.vkbur AS SalesOffice, h.vkgrp AS SalesGroup, h.kunnr AS SoldToParty, h.erdat AS CreatedDate, h.erzet AS CreatedTime, h.ernam AS CreatedBy, h.netwr AS NetValueHeader, h.waerk AS Currency, h.erdat AS CreatedDateHeader, coalesce(s.parnr, '') AS SellerPartner
FROM i JOIN h ON i.vbeln = h.vbeln LEFT JOIN s ON i.vbeln = s.vbeln
