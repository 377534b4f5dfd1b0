-- Reference result of invoices for orders in DuckDB SQL.
SELECT DISTINCT trim(aubel, ' ') AS order_id, trim(aupos, ' ') AS order_item, trim(vbeln, ' ') AS billing_id,
  trim(posnr, ' ') AS billing_item
FROM vbrp WHERE trim(aubel, ' ') IN (SELECT trim(vbeln, ' ') FROM vbak WHERE trim(auart, ' ') = 'ZMAQ')
