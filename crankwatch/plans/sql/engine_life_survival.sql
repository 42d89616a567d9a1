WITH ended AS (
    SELECT *, hour_meter - lag(hour_meter, 1, 0) OVER in_time AS life_hours, lead(overhaul_id) OVER in_time IS NULL AS is_last
    FROM overhauls WINDOW in_time AS (PARTITION BY engine_id ORDER BY overhauled_at, overhaul_id)
), lives AS (
    SELECT life_hours, coalesce(reason IN ('wear', 'breakdown'), false) AS failed FROM ended
    UNION ALL
    SELECT max(entry.hour_meter - coalesce(ended.hour_meter, 0)), false
    FROM engine_logbook AS entry LEFT JOIN ended ON entry.engine_id = ended.engine_id AND is_last
    WHERE logged_at >= coalesce(overhauled_at, logged_at) GROUP BY entry.engine_id
), lengths AS (
    SELECT life_hours, (sum(count(*)) OVER (ORDER BY life_hours DESC))::BIGINT AS at_risk,
           count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS censored
    FROM lives WHERE life_hours > 0 GROUP BY life_hours
)
SELECT *, product(1 - failures / at_risk) OVER (ORDER BY life_hours) AS survival FROM lengths
