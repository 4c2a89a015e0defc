-- Bank rows with an amount of exactly zero (0.0 or -0.0).
SELECT 'Zero Bank Amount' AS Type, Transaction_ID, Date, Amount, Description,
       'Low' AS Severity, 'Bank transaction with zero amount' AS Notes
FROM bank_lines WHERE Amount = 0 AND NOT isnan(Amount)
