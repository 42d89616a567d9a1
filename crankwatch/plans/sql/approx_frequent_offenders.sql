SELECT engine_id, sensor, count(*) AS estimated_criticals, (sum(count(*)) OVER ())::BIGINT AS fleet_criticals
FROM cells WHERE abs(static_z) >= 3 GROUP BY engine_id, sensor
QUALIFY 100 * estimated_criticals >= fleet_criticals
