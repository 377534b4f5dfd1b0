-- Reference result of plants in use in DuckDB SQL.
SELECT trim(werks, ' ') AS plant, count(*) AS n_lines FROM vbrp GROUP BY 1
