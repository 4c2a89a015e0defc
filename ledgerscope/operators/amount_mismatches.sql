WITH l AS (
    SELECT Transaction_ID, count(*) AS ledger_rows,
           coalesce(sum(abs(Amount)) FILTER (WHERE NOT isnan(Amount)), 0.0) AS ledger_total
    FROM ledger_entries WHERE Transaction_ID IS NOT NULL GROUP BY Transaction_ID
), b AS (
    SELECT Transaction_ID, count(*) AS bank_rows,
           coalesce(sum(abs(Amount)) FILTER (WHERE NOT isnan(Amount)), 0.0) AS bank_total
    FROM bank_lines WHERE Transaction_ID IS NOT NULL GROUP BY Transaction_ID
)
SELECT Transaction_ID, ledger_rows, bank_rows, ledger_total, bank_total
FROM l JOIN b USING (Transaction_ID)
WHERE CASE WHEN isinf(ledger_total) OR isinf(bank_total) THEN ledger_total <> bank_total
           ELSE abs(ledger_total - bank_total) > 0.005 END
