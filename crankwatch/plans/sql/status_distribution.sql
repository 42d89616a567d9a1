SELECT engine_id, name AS health_status, status_order, count(*) FILTER (scored.health_status = name) AS readings,
       round_even(1000 * count(*) FILTER (scored.health_status = name) / count(*), 0) / 10 AS share_percent
FROM scored, (VALUES ('OPTIMAL', 1), ('GOOD', 2), ('CAUTION', 3), ('ALERT', 4), ('CRITICAL', 5))
             AS statuses (name, status_order)
GROUP BY engine_id, name, status_order
