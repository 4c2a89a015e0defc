-- Bank rows whose non-null ID is on no ledger row.
SELECT 'Bank Only' AS Type, b.Transaction_ID, b.Date, b.Amount, b.Description,
       'High' AS Severity, 'Transaction in bank but not in ledger' AS Notes
FROM bank_lines b
WHERE b.Transaction_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.Transaction_ID = b.Transaction_ID)
