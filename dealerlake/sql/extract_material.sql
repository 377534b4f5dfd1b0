-- Reference result of extract material in DuckDB SQL.
SELECT m.matnr AS Material, m.mtart AS MaterialType, m.matkl AS MaterialGroup, m.spart AS Division, m.prdha AS ProductHierarchy, m.mfrnr AS Manufacturer, m.mfrpn AS MfgPartNumber, m.meins AS BaseUOM, m.brgew AS GrossWeight, m.ntgew AS NetWeight, m.gewei AS WeightUnit, m.lvorm AS DeletionFlag, m.ersda AS CreatedDate, m.laeda AS LastChangeDate, p.werks AS Plant, p.dispo AS MRPController, p.dismm AS MRPType, p.plifz AS PlannedDelivTime, p.eisbe AS SafetyStock, p.lgrad AS ServiceLevel, t.maktx AS MaterialDescription
FROM mara m JOIN (SELECT matnr, max(maktx) AS maktx FROM makt WHERE trim(spras, ' ') = 'S' GROUP BY matnr) t ON m.matnr = t.matnr LEFT JOIN marc p ON m.matnr = p.matnr
