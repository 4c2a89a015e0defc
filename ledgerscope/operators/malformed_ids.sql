-- Present IDs that are not exactly TX and ten ASCII digits.
SELECT 'ledger' AS source, row_id, Transaction_ID FROM ledger_entries
WHERE Transaction_ID IS NOT NULL AND NOT regexp_full_match(Transaction_ID, 'TX[0-9]{10}')
UNION ALL
SELECT 'bank', row_id, Transaction_ID FROM bank_lines
WHERE Transaction_ID IS NOT NULL AND NOT regexp_full_match(Transaction_ID, 'TX[0-9]{10}')
