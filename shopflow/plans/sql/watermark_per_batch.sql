WITH b AS (SELECT batch_id, min(arrived_at) AS arrived_at, count(*) AS lines, count(event_time) AS events,
                  max(event_time) AS max_event_time FROM batched GROUP BY batch_id)
SELECT batch_id, arrived_at, lines, events, max_event_time,
       max(max_event_time) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) - INTERVAL 5 SECOND AS watermark
FROM b
