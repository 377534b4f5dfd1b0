-- Reference result of extract seller in DuckDB SQL.
SELECT DISTINCT parnr AS SellerPartner FROM vbpa WHERE trim(parvw, ' ') = 'VE' AND coalesce(trim(parnr, ' ') <> '', false)
