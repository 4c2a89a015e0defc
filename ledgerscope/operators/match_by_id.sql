-- Full outer match on non-null IDs with both sides' columns.
WITH l AS (SELECT * FROM ledger_entries WHERE Transaction_ID IS NOT NULL),
     b AS (SELECT * FROM bank_lines WHERE Transaction_ID IS NOT NULL)
SELECT coalesce(l.Transaction_ID, b.Transaction_ID) AS Transaction_ID,
       l.row_id AS row_id_ledger, l.Date AS Date_ledger, l.Amount AS Amount_ledger,
       l.Description AS Description_ledger,
       b.row_id AS row_id_bank, b.Date AS Date_bank, b.Amount AS Amount_bank,
       b.Description AS Description_bank,
       CASE WHEN l.row_id IS NULL THEN 'right_only'
            WHEN b.row_id IS NULL THEN 'left_only' ELSE 'both' END AS match_status
FROM l FULL OUTER JOIN b ON l.Transaction_ID = b.Transaction_ID
