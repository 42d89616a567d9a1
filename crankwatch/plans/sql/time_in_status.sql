WITH steps AS (
    SELECT *, least(epoch_us(lead(ts) OVER history) - epoch_us(ts), 60000000) AS lasts,
           (lag(health_status) OVER history = health_status
            AND ts <= lag(ts) OVER history + INTERVAL 60 SECONDS) IS NOT TRUE AS opens
    FROM scored WHERE ts IS NOT NULL AND first_copy
    WINDOW history AS (PARTITION BY engine_id ORDER BY ts, reading_id)
), spells AS (
    SELECT engine_id, health_status, sum(lasts) AS lasts
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY engine_id ORDER BY ts, reading_id) AS spell FROM steps)
    GROUP BY engine_id, health_status, spell
)
SELECT engine_id, health_status, count(*) AS spells, sum(lasts) / 1e6 AS total_seconds,
       max(lasts) / 1e6 AS longest_spell_seconds
FROM spells GROUP BY ALL
