-- Ledger rows with a zero or negative amount; null and NaN are not reported.
SELECT row_id, Amount FROM ledger_entries WHERE Amount <= 0 AND NOT isnan(Amount)
