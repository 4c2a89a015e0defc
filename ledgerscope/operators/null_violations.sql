-- One row per row and missing column among Date, Amount (NaN counts) and Description.
WITH t AS (
  SELECT 'ledger' AS source, row_id, Date, Amount, Description FROM ledger_entries
  UNION ALL SELECT 'bank', row_id, Date, Amount, Description FROM bank_lines
)
SELECT source, row_id, 'Date' AS column_name FROM t WHERE Date IS NULL
UNION ALL SELECT source, row_id, 'Amount' FROM t WHERE Amount IS NULL OR isnan(Amount)
UNION ALL SELECT source, row_id, 'Description' FROM t WHERE Description IS NULL
