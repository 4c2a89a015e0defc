-- The streamed result once every row has arrived: one-sided IDs over the whole tables.
SELECT 'Ledger Only' AS Type, l.Transaction_ID, l.Date, l.Amount, l.Description,
       'High' AS Severity, 'Transaction in ledger but not in bank statement' AS Notes
FROM ledger_entries l
WHERE l.Transaction_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.Transaction_ID = l.Transaction_ID)
UNION ALL
SELECT 'Bank Only' AS Type, b.Transaction_ID, b.Date, b.Amount, b.Description,
       'High' AS Severity, 'Transaction in bank but not in ledger' AS Notes
FROM bank_lines b
WHERE b.Transaction_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.Transaction_ID = b.Transaction_ID)
