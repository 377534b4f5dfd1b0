-- Reference result of change log stream refresh in DuckDB SQL.
SELECT entity, object_id, count(DISTINCT changenr) AS n_changes, max(d) AS last_change,
  coalesce(bool_or(del), false) AS deleted
FROM (SELECT CASE trim(objectclas, ' ') WHEN 'DEBI' THEN 'customer' WHEN 'MATERIAL' THEN 'material' WHEN 'VERKBELEG' THEN 'sales_order' WHEN 'FAKTBELEG' THEN 'billing' WHEN 'EQUI' THEN 'equipment' WHEN 'FKKKO' THEN 'receivable' END AS entity, trim(objectid, ' ') AS object_id, changenr, nullif((CASE WHEN trim(udate, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(udate, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(udate, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(udate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(udate, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS d,
        trim(chngind, ' ') = 'D' AS del FROM change_log) r
WHERE entity IS NOT NULL
GROUP BY entity, object_id
