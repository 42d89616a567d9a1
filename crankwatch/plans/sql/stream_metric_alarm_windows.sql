SELECT engine_id, window_start, count(timely) AS timely_points, count(*) - count(timely) AS late_points,
       avg(timely) AS avg_health_score,
       CASE WHEN count(timely) = 0 THEN 'INSUFFICIENT_DATA' WHEN round(avg(timely), 9) < 60 THEN 'ALARM' ELSE 'OK' END
           AS alarm_state
FROM (SELECT *, if(received_at <= window_start + INTERVAL 15 MINUTES, metric_value, NULL) AS timely
      FROM points WHERE metric_name = 'HealthScore')
GROUP BY engine_id, window_start
