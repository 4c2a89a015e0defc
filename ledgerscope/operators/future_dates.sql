-- Rows dated after the 2025-01-01 cut-off.
SELECT 'ledger' AS source, row_id, Date FROM ledger_entries WHERE Date > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL
SELECT 'bank', row_id, Date FROM bank_lines WHERE Date > TIMESTAMP '2025-01-01 00:00:00'
