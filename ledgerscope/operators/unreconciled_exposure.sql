-- Distinct one-sided ID findings per side, counted and totalled in absolute value.
WITH f AS (
  SELECT DISTINCT 'Ledger Only' AS Type, l.Transaction_ID, l.Date,
         CASE WHEN l.Amount = 0 THEN 0.0 ELSE l.Amount END AS Amount, l.Description
  FROM ledger_entries l
  WHERE l.Transaction_ID IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.Transaction_ID = l.Transaction_ID)
  UNION ALL
  SELECT DISTINCT 'Bank Only', b.Transaction_ID, b.Date,
         CASE WHEN b.Amount = 0 THEN 0.0 ELSE b.Amount END, b.Description
  FROM bank_lines b
  WHERE b.Transaction_ID IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.Transaction_ID = b.Transaction_ID)
), s AS (
  SELECT Type, count(*) AS n,
         sum(abs(Amount)) FILTER (WHERE Amount IS NOT NULL AND NOT isnan(Amount)) AS total
  FROM f GROUP BY Type
)
SELECT k.Type, 'High' AS Severity, coalesce(s.n, 0)::BIGINT AS Count,
       round_even(coalesce(s.total, 0), 2) AS Total_Amount
FROM (VALUES ('Ledger Only'), ('Bank Only')) k(Type) LEFT JOIN s ON s.Type = k.Type
