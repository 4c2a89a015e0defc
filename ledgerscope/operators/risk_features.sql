-- Amount and hour of day per ledger row, and whether the outlier model scores the row.
SELECT row_id, Amount, CAST(hour(Date) AS INTEGER) AS Date_Hour,
       coalesce(Date IS NOT NULL AND Amount IS NOT NULL AND NOT isnan(Amount) AND NOT isinf(Amount), false) AS eligible
FROM ledger_entries
