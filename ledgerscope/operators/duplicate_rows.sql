-- Rows whose (Date, Amount, Description) occurs more than once in the same table;
-- nulls equal, NaN equal, -0.0 equal to 0.0.
WITH t AS (
  SELECT 'ledger' AS source, row_id, Date, CASE WHEN Amount = 0 THEN 0.0 ELSE Amount END AS a, Description
  FROM ledger_entries
  UNION ALL
  SELECT 'bank', row_id, Date, CASE WHEN Amount = 0 THEN 0.0 ELSE Amount END, Description
  FROM bank_lines
), g AS (
  SELECT source, row_id, count(*) OVER (PARTITION BY source, Date, a, Description) AS group_size FROM t
)
SELECT source, row_id, group_size::BIGINT AS group_size FROM g WHERE group_size > 1
