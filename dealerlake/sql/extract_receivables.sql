-- Reference result of extract receivables in DuckDB SQL.
SELECT bukrs AS CompanyCode, kunnr AS Customer, belnr AS AccountingDoc, gjahr AS FiscalYear, buzei AS LineItem, blart AS DocType, budat AS PostingDate, bldat AS DocumentDate, waers AS Currency, dmbtr AS AmountLocalCurrency, wrbtr AS AmountDocCurrency, shkzg AS DebitCredit, zfbdt AS BaselinePayDate, zbd1t AS PayTermDays1, zbd2t AS PayTermDays2, zbd3t AS PayTermDays3, rebzg AS InvoiceReference, vbeln AS BillingDocument, zuonr AS AssignmentNumber, sgtxt AS ItemText, augdt AS ClearingDate, augbl AS ClearingDoc FROM (
  SELECT *, row_number() OVER (PARTITION BY bukrs, kunnr, belnr, gjahr, buzei ORDER BY coalesce(trim(augbl, ' ') <> '', false) DESC, nullif((CASE WHEN trim(augdt, ' ') IN ('00000000', '99991231') THEN NULL WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(augdt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(augdt, ' '), '%Y-%m-%d') AS DATE) END), DATE '9999-12-31') DESC NULLS LAST, blart DESC NULLS LAST, budat DESC NULLS LAST, bldat DESC NULLS LAST, waers DESC NULLS LAST, dmbtr DESC NULLS LAST, wrbtr DESC NULLS LAST, shkzg DESC NULLS LAST, zfbdt DESC NULLS LAST, zbd1t DESC NULLS LAST, zbd2t DESC NULLS LAST, zbd3t DESC NULLS LAST, rebzg DESC NULLS LAST, vbeln DESC NULLS LAST, zuonr DESC NULLS LAST, sgtxt DESC NULLS LAST, augdt DESC NULLS LAST, augbl DESC NULLS LAST) rn
  FROM ar_items) WHERE rn = 1
