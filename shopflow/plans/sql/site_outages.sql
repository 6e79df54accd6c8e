WITH times AS (SELECT DISTINCT Source, event_time AS t FROM decoded WHERE Source <> 'LoggedOut' AND event_time IS NOT NULL),
hosts AS (SELECT Source, count(*) - 1 AS gaps, epoch_us(max(t)) - epoch_us(min(t)) AS span FROM times GROUP BY 1 HAVING count(*) > 1),
quiet AS (SELECT Source, t AS quiet_from, lead(t) OVER (PARTITION BY Source ORDER BY t) AS quiet_until FROM times),
lengths AS (SELECT *, (epoch_us(coalesce(quiet_until, (SELECT max(event_time) FROM decoded))) - epoch_us(quiet_from))::HUGEINT * gaps AS length
            FROM quiet JOIN hosts USING (Source))
SELECT Source, quiet_from, quiet_until, length::DOUBLE / span AS usual_gaps FROM lengths WHERE length > 10 * span::HUGEINT
