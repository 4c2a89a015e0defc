-- Rows breaking each rule per source; every rule but malformed_id blocks.
WITH t AS (
  SELECT 'ledger' AS source, * FROM ledger_entries
  UNION ALL SELECT 'bank', * FROM bank_lines
), c AS (
  SELECT source,
    count(*) FILTER (WHERE Date IS NULL OR Amount IS NULL OR isnan(Amount) OR Description IS NULL) AS null_value,
    count(*) FILTER (WHERE Date > TIMESTAMP '2025-01-01 00:00:00') AS future_date,
    count(*) FILTER (WHERE Amount <= 0 AND NOT isnan(Amount)) AS non_positive_amount,
    count(*) FILTER (WHERE isinf(Amount)) AS infinite_amount,
    count(*) FILTER (WHERE Transaction_ID IS NOT NULL AND NOT regexp_full_match(Transaction_ID, 'TX[0-9]{10}')) AS malformed_id
  FROM t GROUP BY source
)
SELECT source, rule, violations::BIGINT AS violations, rule <> 'malformed_id' AS blocking
FROM (UNPIVOT c ON null_value, future_date, non_positive_amount, infinite_amount, malformed_id
      INTO NAME rule VALUE violations)
WHERE NOT (source = 'bank' AND rule = 'non_positive_amount')
