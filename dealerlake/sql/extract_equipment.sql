-- Reference result of extract equipment in DuckDB SQL.
SELECT e.equnr AS EquipmentNumber, e.sernr AS SerialNumber, e.serge AS MfgSerialNumber, e.matnr AS Material, e.charge AS Batch, e.eqart AS EquipmentCategory, e.typbz AS TypeDescription, e.herst AS Manufacturer, e.aedat AS LastChangeDate, e.lvorm AS DeletionFlag, t.eqktx AS EquipmentDescription
FROM equi e LEFT JOIN (SELECT equnr, max(eqktx) AS eqktx FROM eqkt WHERE trim(spras, ' ') = 'S' GROUP BY equnr) t ON e.equnr = t.equnr
