-- Reference result of billing code frequency in DuckDB SQL.
SELECT 'vbtyp' AS code_column, vbtyp AS code, count(*) AS n FROM vbrk GROUP BY vbtyp
UNION ALL SELECT 'rfbsk', rfbsk, count(*) FROM vbrk GROUP BY rfbsk
UNION ALL SELECT 'fksto', fksto, count(*) FROM vbrk GROUP BY fksto
