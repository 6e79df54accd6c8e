WITH days AS (SELECT DISTINCT CustomerId, event_time::DATE AS day FROM decoded WHERE CustomerId IS NOT NULL AND event_time IS NOT NULL),
cohorts AS (SELECT CustomerId, min(day) AS cohort FROM days GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort, (day - cohort)::INT AS days_later, cohort_size, count(*) AS active, count(*) / cohort_size AS share
FROM days JOIN cohorts USING (CustomerId) JOIN sizes USING (cohort) GROUP BY cohort, days_later, cohort_size
