-- Reference result of the seller lookup in DuckDB SQL.
WITH partners AS (SELECT DISTINCT vbeln, posnr, parvw, kunnr, parnr FROM vbpa WHERE posnr = '000000' AND parvw = 'VE'),
m AS (SELECT vbeln, count(*) AS n, any_value(kunnr) AS kunnr FROM partners GROUP BY vbeln)
SELECT h.vbeln, h.kunag, CASE WHEN m.n = 1 THEN m.kunnr END AS seller, CAST(coalesce(m.n, 0) AS BIGINT) AS n_matches
FROM vbrk h LEFT JOIN m ON h.vbeln = m.vbeln
