-- Ledger rows whose non-null ID is on no bank row.
SELECT 'Ledger Only' AS Type, l.Transaction_ID, l.Date, l.Amount, l.Description,
       'High' AS Severity, 'Transaction in ledger but not in bank statement' AS Notes
FROM ledger_entries l
WHERE l.Transaction_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.Transaction_ID = l.Transaction_ID)
