-- One whole-ledger finding when the Benford p-value on counts is below 0.05.
WITH d AS (
  SELECT CAST(regexp_extract(CAST(abs(Amount) AS VARCHAR), '[1-9]') AS INTEGER) AS digit
  FROM ledger_entries
  WHERE Amount IS NOT NULL AND NOT isnan(Amount) AND NOT isinf(Amount) AND Amount <> 0
), t AS (SELECT count(*) AS n FROM d),
c AS (
  SELECT g.digit, count(d.digit) AS o FROM range(1, 10) g(digit) LEFT JOIN d ON d.digit = g.digit GROUP BY g.digit
), s AS (
  SELECT max(t.n) AS n, sum(power(o - t.n * log10(1 + 1 / digit), 2) / (t.n * log10(1 + 1 / digit))) AS chi2
  FROM c CROSS JOIN t
), p AS (
  SELECT n, CASE WHEN 'counts' = 'counts' THEN chi2 ELSE chi2 / n END AS x FROM s
), q AS (
  SELECT n, exp(-x / 2) * (1 + x / 2 + power(x / 2, 2) / 2 + power(x / 2, 3) / 6) AS pv FROM p
)
SELECT 'Benford Anomaly' AS Type, 'N/A' AS Transaction_ID, CAST(NULL AS TIMESTAMP) AS Date,
       CAST(NULL AS DOUBLE) AS Amount, 'First-digit distribution deviates' AS Description,
       'High' AS Severity,
       printf('Possible data manipulation or error in ledger amounts (p=%.4f)', pv) AS Notes
FROM q WHERE n >= 30 AND pv < 0.05
