-- Leading non-zero digit of |Amount| in shortest decimal form; DuckDB prints doubles shortest.
WITH d AS (
  SELECT CAST(regexp_extract(CAST(abs(Amount) AS VARCHAR), '[1-9]') AS INTEGER) AS digit
  FROM ledger_entries
  WHERE Amount IS NOT NULL AND NOT isnan(Amount) AND NOT isinf(Amount) AND Amount <> 0
), n AS (SELECT count(*) AS n FROM d)
SELECT g.digit::INTEGER AS digit, count(d.digit)::BIGINT AS count,
       CASE WHEN max(n.n) > 0 THEN count(d.digit) / max(n.n) END AS observed_share,
       log10(1 + 1 / g.digit) AS expected_share
FROM range(1, 10) g(digit) CROSS JOIN n LEFT JOIN d ON d.digit = g.digit
GROUP BY g.digit
