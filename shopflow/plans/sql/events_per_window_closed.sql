WITH b AS (SELECT batch_id, max(event_time) AS m FROM batched GROUP BY batch_id),
w AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - INTERVAL 5 SECOND AS wm FROM b),
e AS (SELECT to_timestamp(floor(epoch(event_time))::BIGINT // 5 * 5)::TIMESTAMP AS ws, wm
      FROM batched JOIN w USING (batch_id) WHERE event_time IS NOT NULL)
SELECT {'start': ws, 'end': ws + INTERVAL 5 SECOND} AS "window", count(*) AS "count"
FROM e WHERE wm IS NULL OR ws + INTERVAL 5 SECOND > wm
GROUP BY ws HAVING ws + INTERVAL 5 SECOND <= (SELECT max(event_time) FROM decoded) - INTERVAL 5 SECOND
