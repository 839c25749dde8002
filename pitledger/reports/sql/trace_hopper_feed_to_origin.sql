-- uses: standing_movements
WITH RECURSIVE used AS (
    SELECT movement_id, recorded_at, source_unit_id, dest_unit_id, dest_type,
        coalesce(source_type IN (6, 7), false) AS from_pile, tonnes::DECIMAL(38, 2) AS tonnes,
        sum(tonnes) OVER (PARTITION BY dest_unit_id ORDER BY recorded_at, movement_id) - tonnes
            AS tipped_at,
        sum(tonnes) OVER (PARTITION BY source_unit_id ORDER BY recorded_at, movement_id) - tonnes
            AS taken_at
    FROM standing_movements
    WHERE tonnes > 0 AND recorded_at IS NOT NULL AND source_unit_id IS DISTINCT FROM dest_unit_id
), supplies AS (
    SELECT w.movement_id AS carrier, d.movement_id AS supplier,
        d.tipped_at - w.taken_at AS first, d.tipped_at - w.taken_at + d.tonnes AS last
    FROM used w JOIN used d ON d.dest_unit_id = w.source_unit_id
    WHERE w.from_pile AND first < w.tonnes AND last > 0
        AND (d.recorded_at, d.movement_id) < (w.recorded_at, w.movement_id)
), parts (fed, carrier, low, high, deposits) AS (
    SELECT movement_id, movement_id, 0::DECIMAL(38, 2), tonnes, 0 FROM used WHERE dest_type = 20
    UNION ALL
    SELECT fed, supplier, greatest(low, first) - first, least(high, last) - first, deposits + 1
    FROM parts JOIN supplies USING (carrier) WHERE low < last AND first < high
), ends AS (
    SELECT fed, source_unit_id AS origin_unit_id, deposits, high - low - (
        SELECT coalesce(sum(least(high, last) - greatest(low, first)), 0) FROM supplies s
        WHERE s.carrier = p.carrier AND low < last AND first < high
    ) AS unsupplied
    FROM parts p JOIN used ON movement_id = carrier
)
SELECT movement_id, origin_unit_id, dest_unit_id, sum(unsupplied)::DECIMAL(18, 2) AS tonnes,
    max(deposits) AS max_deposits
FROM ends JOIN used ON movement_id = fed
WHERE unsupplied > 0
GROUP BY ALL
