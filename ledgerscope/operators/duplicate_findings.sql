-- One finding per duplicate group with the values of its lowest row_id.
WITH t AS (
  SELECT 'Ledger' AS src, row_id, Transaction_ID, Date, Amount, Description,
         CASE WHEN Amount = 0 THEN 0.0 ELSE Amount END AS a FROM ledger_entries
  UNION ALL
  SELECT 'Bank', row_id, Transaction_ID, Date, Amount, Description,
         CASE WHEN Amount = 0 THEN 0.0 ELSE Amount END FROM bank_lines
), r AS (
  SELECT *, count(*) OVER w AS n, row_number() OVER (w ORDER BY row_id) AS k
  FROM t WINDOW w AS (PARTITION BY src, Date, a, Description)
)
SELECT 'Duplicate in ' || src AS Type, Transaction_ID, Date, Amount, Description,
       'Medium' AS Severity, 'Potential duplicate transaction in ' || lower(src) AS Notes
FROM r WHERE n > 1 AND k = 1
