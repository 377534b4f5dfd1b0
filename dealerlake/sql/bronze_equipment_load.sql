-- Reference result of bronze equipment load in DuckDB SQL.
SELECT equnr, '' AS eqktx, sernr, matnr, charge AS hession, swerk, erdat,
  TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'equipment' AS _source FROM equi
