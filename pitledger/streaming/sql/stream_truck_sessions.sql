-- uses: flagged_movements, resolve_equipment
WITH marked AS (
    SELECT haul_equip_id, recorded_at, tonnes,
        recorded_at > lag(recorded_at) OVER in_order + INTERVAL 45 MINUTE AS after_pause
    FROM flagged_movements JOIN resolve_equipment USING (movement_id)
    WHERE haul_equip_id IS NOT NULL AND recorded_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY haul_equip_id ORDER BY recorded_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY haul_equip_id ORDER BY recorded_at)
            AS session_no
    FROM marked
)
SELECT haul_equip_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
    count(*) AS loads, CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes
FROM numbered
GROUP BY haul_equip_id, session_no
