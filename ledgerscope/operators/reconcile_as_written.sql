-- One-sided rows when a null ID equals every other null ID.
SELECT 'Ledger Only' AS Type, l.Transaction_ID, l.Date, l.Amount, l.Description,
       'High' AS Severity, 'Transaction in ledger but not in bank statement' AS Notes
FROM ledger_entries l
WHERE NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.Transaction_ID IS NOT DISTINCT FROM l.Transaction_ID)
UNION ALL
SELECT 'Bank Only', b.Transaction_ID, b.Date, b.Amount, b.Description,
       'High', 'Transaction in bank but not in ledger'
FROM bank_lines b
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.Transaction_ID IS NOT DISTINCT FROM b.Transaction_ID)
