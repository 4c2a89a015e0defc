-- ID-less ledger and bank pairs with ledger minus bank Date in [-2 days, +3 days).
SELECT l.row_id AS row_id_ledger, b.row_id AS row_id_bank, l.Date AS Date_ledger, b.Date AS Date_bank
FROM ledger_entries l JOIN bank_lines b
  ON l.Date >= b.Date - INTERVAL 2 DAY AND l.Date < b.Date + INTERVAL 3 DAY
WHERE l.Transaction_ID IS NULL AND b.Transaction_ID IS NULL
