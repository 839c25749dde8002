-- uses: flagged_movements, resolve_sources, resolve_destinations
SELECT m.*, s.source_unit_id, d.dest_unit_id, s.tier AS source_tier, d.tier AS dest_tier,
    (SELECT type_code FROM units WHERE unit_id = s.source_unit_id) AS source_type,
    (SELECT type_code FROM units WHERE unit_id = d.dest_unit_id) AS dest_type
FROM flagged_movements m
JOIN resolve_sources s USING (movement_id)
JOIN resolve_destinations d USING (movement_id)
