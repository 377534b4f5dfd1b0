-- Reference result of extract billing in DuckDB SQL.
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vbeln ORDER BY nullif((CASE WHEN trim(aedat, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(aedat, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(aedat, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, coalesce(trim(fksto, ' ') = 'X', false) DESC, fkart DESC NULLS LAST, fkdat DESC NULLS LAST, vkorg DESC NULLS LAST, vtweg DESC NULLS LAST, spart DESC NULLS LAST, kunag DESC NULLS LAST, kunrg DESC NULLS LAST, netwr DESC NULLS LAST, waerk DESC NULLS LAST, bukrs DESC NULLS LAST, vbtyp DESC NULLS LAST, rfbsk DESC NULLS LAST, fksto DESC NULLS LAST, sfakn DESC NULLS LAST, erdat DESC NULLS LAST, erzet DESC NULLS LAST, ernam DESC NULLS LAST, aedat DESC NULLS LAST) rn FROM vbrk) WHERE rn = 1),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vbeln, posnr ORDER BY matnr DESC NULLS LAST, arktx DESC NULLS LAST, fkimg DESC NULLS LAST, vrkme DESC NULLS LAST, netwr DESC NULLS LAST, mwsbp DESC NULLS LAST, werks DESC NULLS LAST, lgort DESC NULLS LAST, matkl DESC NULLS LAST, pstyv DESC NULLS LAST, aubel DESC NULLS LAST, aupos DESC NULLS LAST, vgbel DESC NULLS LAST, vgpos DESC NULLS LAST, charg DESC NULLS LAST) rn FROM vbrp) WHERE rn = 1),
s AS (SELECT vbeln, min(parnr) AS parnr FROM vbpa WHERE trim(posnr, ' ') = '000000' AND trim(parvw, ' ') = 'VE' GROUP BY vbeln)
SELECT i.vbeln AS BillingDocument, i.posnr AS BillingItem, i.matnr AS Material, i.arktx AS ItemDescription, i.fkimg AS BilledQty, i.vrkme AS SalesUnit, i.netwr AS NetValueItem, i.mwsbp AS TaxAmount, i.werks AS Plant, i.lgort AS StorageLocation, i.matkl AS MaterialGroup, i.pstyv AS ItemCategory, i.aubel AS SalesOrder, i.aupos AS SalesOrderItem, i.vgbel AS ReferenceDoc, i.vgpos AS ReferenceItem, i.charg AS Batch, h.fkart AS BillingType, h.fkdat AS BillingDate, h.vkorg AS SalesOrg, h.vtweg AS DistChannel, h.spart AS Division, h.kunag AS SoldToParty, h.kunrg AS Payer, h.netwr AS NetValueHeader, h.waerk AS Currency, h.bukrs AS CompanyCode, h.vbtyp AS SDDocCategory, h.rfbsk AS BillingStatus, h.fksto AS CancelledFlag, h.sfakn AS CancelledBilling, h.erdat AS CreatedDate, h.erzet AS CreatedTime, h.erdat AS DocCreatedDate, coalesce(s.parnr, '') AS SellerPartner
FROM i JOIN h ON i.vbeln = h.vbeln LEFT JOIN s ON i.vbeln = s.vbeln
