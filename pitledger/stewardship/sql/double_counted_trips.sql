WITH entries AS (
    SELECT movement_id, recorded_at, tonnes,
        [lower(rtrim(haul_name, ' ')), CAST(haul_ext_id AS VARCHAR),
            lower(rtrim(source_name, ' ')), lower(rtrim(dest_name, ' '))] AS trip
    FROM movements
    WHERE recorded_at IS NOT NULL AND list_count(trip) = 4
), marked AS (
    SELECT *, recorded_at > lag(recorded_at) OVER in_order + INTERVAL 60 SECOND AS after_pause
    FROM entries
    WINDOW in_order AS (PARTITION BY trip ORDER BY recorded_at, movement_id)
), chained AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS chain_no
    FROM marked
    WINDOW in_order AS (PARTITION BY trip ORDER BY recorded_at, movement_id)
)
SELECT movement_id,
    first(movement_id) OVER (PARTITION BY trip, chain_no ORDER BY recorded_at, movement_id)
        AS kept_movement_id,
    count(*) OVER (PARTITION BY trip, chain_no) AS chain_length,
    tonnes
FROM chained
QUALIFY movement_id <> kept_movement_id
