-- Reference result of receivable aging in DuckDB SQL.
WITH b AS (SELECT bukrs, kunnr, belnr, gjahr, buzei, budat, bldat, zfbdt, dmbtr, waers, augbl, augdt,
  '' AS zterm, '' AS xblnr, shkzg, wrbtr, TIMESTAMP '2025-07-01 06:00:00' AS _loaded_at, 'receivables' AS _source
FROM (SELECT *, row_number() OVER (PARTITION BY bukrs, kunnr, belnr, gjahr, buzei ORDER BY coalesce(trim(augbl, ' ') <> '', false) DESC, nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST,
    budat DESC NULLS LAST, bldat DESC NULLS LAST, zfbdt DESC NULLS LAST, dmbtr DESC NULLS LAST, waers DESC NULLS LAST, augbl DESC NULLS LAST, augdt DESC NULLS LAST, shkzg DESC NULLS LAST, wrbtr DESC NULLS LAST) AS rn FROM ar_items) WHERE rn = 1
),
t AS (SELECT trim(bukrs, ' ') AS company_code, regexp_replace(trim(kunnr, ' '), '^0+', '') AS customer_id, nullif((CASE WHEN trim(zfbdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(zfbdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(zfbdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(zfbdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(zfbdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') AS due_date, (CASE WHEN trim(shkzg, ' ') = 'H' THEN -1 ELSE 1 END) * (CASE WHEN wrbtr IS NULL OR trim(wrbtr, ' ') = '' THEN CAST(0 AS DECIMAL(15,2)) WHEN regexp_full_match(trim(wrbtr, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(trim(wrbtr, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) WHEN regexp_full_match(trim(wrbtr, ' '), '[0-9]+(\.[0-9]+)?-') THEN CAST(round(CAST('-' || rtrim(trim(wrbtr, ' '), '-') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) END) AS amount,
  trim(waers, ' ') AS currency, coalesce(trim(augbl, ' ') <> '', false) AS is_cleared FROM b)
SELECT company_code, customer_id, currency,
  CASE WHEN due_date IS NULL THEN 'no due date'
       WHEN date_diff('day', due_date, DATE '2025-07-01') <= 0 THEN 'not due'
       WHEN date_diff('day', due_date, DATE '2025-07-01') <= 30 THEN '1-30'
       WHEN date_diff('day', due_date, DATE '2025-07-01') <= 60 THEN '31-60'
       WHEN date_diff('day', due_date, DATE '2025-07-01') <= 90 THEN '61-90'
       ELSE 'over 90' END AS bucket,
  count(*) AS n_items, CAST(sum(amount) AS DECIMAL(25,2)) AS open_amount
FROM t WHERE NOT is_cleared GROUP BY ALL
