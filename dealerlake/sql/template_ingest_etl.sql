-- Reference result of template ingest etl in DuckDB SQL.
SELECT trim(vbeln, ' ') AS vbeln, trim(posnr, ' ') AS posnr, trim(matnr, ' ') AS matnr, trim(arktx, ' ') AS arktx, trim(fkimg, ' ') AS fkimg, trim(vrkme, ' ') AS vrkme, trim(netwr, ' ') AS netwr, trim(mwsbp, ' ') AS mwsbp, trim(werks, ' ') AS werks, trim(lgort, ' ') AS lgort, trim(matkl, ' ') AS matkl, trim(pstyv, ' ') AS pstyv, trim(aubel, ' ') AS aubel, trim(aupos, ' ') AS aupos, trim(vgbel, ' ') AS vgbel, trim(vgpos, ' ') AS vgpos, trim(charg, ' ') AS charg FROM vbrp WHERE NOT (vbeln IS NULL AND posnr IS NULL AND matnr IS NULL AND arktx IS NULL AND fkimg IS NULL AND vrkme IS NULL AND netwr IS NULL AND mwsbp IS NULL AND werks IS NULL AND lgort IS NULL AND matkl IS NULL AND pstyv IS NULL AND aubel IS NULL AND aupos IS NULL AND vgbel IS NULL AND vgpos IS NULL AND charg IS NULL)
