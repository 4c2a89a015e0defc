-- Rows breaking any rule, the sorted rules, and whether a blocking one is among them.
WITH t AS (
  SELECT 'ledger' AS source, * FROM ledger_entries
  UNION ALL SELECT 'bank', * FROM bank_lines
), r AS (
  SELECT source, row_id, list_sort(list_filter([
      CASE WHEN Date IS NULL OR Amount IS NULL OR isnan(Amount) OR Description IS NULL THEN 'null_value' END,
      CASE WHEN Date > TIMESTAMP '2025-01-01 00:00:00' THEN 'future_date' END,
      CASE WHEN source = 'ledger' AND Amount <= 0 AND NOT isnan(Amount) THEN 'non_positive_amount' END,
      CASE WHEN isinf(Amount) THEN 'infinite_amount' END,
      CASE WHEN Transaction_ID IS NOT NULL AND NOT regexp_full_match(Transaction_ID, 'TX[0-9]{10}') THEN 'malformed_id' END
    ], lambda x: x IS NOT NULL)) AS rules
  FROM t
)
SELECT source, row_id, rules, list_filter(rules, lambda x: x <> 'malformed_id') <> [] AS quarantined
FROM r WHERE len(rules) > 0
