-- Reference result of extract customer in DuckDB SQL.
SELECT k.kunnr AS CustomerNumber, k.name1 AS Name1, k.name2 AS Name2, k.stcd1 AS TaxNumber1, k.stcd2 AS TaxNumber2, k.ktokd AS AccountGroup, k.land1 AS Country, k.regio AS Region, k.spras AS Language, k.brsch AS IndustrySector, k.kukla AS CustomerClass, k.erdat AS CreatedDate, k.ernam AS CreatedBy, k.loevm AS DeletionFlag, a.street AS Street, a.house_num1 AS HouseNumber, a.city1 AS City, a.city2 AS District, a.post_code1 AS PostalCode, a.region AS AddrRegion, a.country AS AddrCountry, a.tel_number AS Phone, a.fax_number AS Fax
FROM kna1 k LEFT JOIN (SELECT * FROM adrc WHERE trim(nation, ' ') = '') a ON k.adrnr = a.addrnumber AND coalesce(trim(k.adrnr, ' ') <> '', false)
