-- Reference result of template gold export in DuckDB SQL.
SELECT vbeln, count(*) AS count FROM vbrp GROUP BY vbeln
