-- Matched pairs and one-sided rows over non-null IDs.
WITH l AS (SELECT Transaction_ID, count(*) AS n FROM ledger_entries WHERE Transaction_ID IS NOT NULL GROUP BY 1),
     b AS (SELECT Transaction_ID, count(*) AS n FROM bank_lines WHERE Transaction_ID IS NOT NULL GROUP BY 1),
     j AS (SELECT coalesce(l.n, 0) AS nl, coalesce(b.n, 0) AS nb
           FROM l FULL OUTER JOIN b ON l.Transaction_ID = b.Transaction_ID)
SELECT 'both' AS match_status, coalesce(sum(nl * nb), 0)::BIGINT AS "rows" FROM j
UNION ALL SELECT 'left_only', coalesce(sum(CASE WHEN nb = 0 THEN nl END), 0)::BIGINT FROM j
UNION ALL SELECT 'right_only', coalesce(sum(CASE WHEN nl = 0 THEN nb END), 0)::BIGINT FROM j
