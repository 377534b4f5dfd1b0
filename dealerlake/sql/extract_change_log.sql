-- Reference result of extract change log in DuckDB SQL.
SELECT DISTINCT objectclas AS ObjectClass, objectid AS ObjectId, changenr AS ChangeNumber, username AS ChangedBy, udate AS ChangeDate, utime AS ChangeTime, tcode AS TransactionCode, tabname AS TableName, tabkey AS TableKey, fname AS FieldName, chngind AS ChangeIndicator, value_new AS NewValue, value_old AS OldValue FROM change_log
WHERE trim(objectclas, ' ') IN ('DEBI', 'MATERIAL', 'VERKBELEG', 'FAKTBELEG', 'EQUI', 'FKKKO')
