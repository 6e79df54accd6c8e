WITH b AS (SELECT CustomerId, count(*) AS n, bool_or(is_logout) AS closed
           FROM decoded WHERE CustomerId IS NOT NULL GROUP BY ALL)
SELECT CustomerId, n AS totalEvents, NOT closed AS LoggedIn FROM b
UNION ALL
SELECT CustomerId, 0, false FROM b WHERE NOT closed
