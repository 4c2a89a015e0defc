-- Chi-square of leading digits against Benford on counts and on shares, 8 degrees of freedom.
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
)
SELECT n::BIGINT AS n, chi2 AS chi2_counts,
       exp(-chi2 / 2) * (1 + chi2 / 2 + power(chi2 / 2, 2) / 2 + power(chi2 / 2, 3) / 6) AS p_counts,
       chi2 / n AS chi2_proportions,
       exp(-chi2 / n / 2) * (1 + chi2 / n / 2 + power(chi2 / n / 2, 2) / 2 + power(chi2 / n / 2, 3) / 6) AS p_proportions
FROM s WHERE n >= 30
