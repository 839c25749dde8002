-- uses: resolve_destinations
SELECT movement_id, dest_unit_id, (
    SELECT min(crusher.unit_id)
    FROM units hopper JOIN units crusher USING (parent_id)
    WHERE hopper.unit_id = dest_unit_id AND hopper.type_code = 20 AND crusher.type_code = 8
) AS crusher_unit_id
FROM resolve_destinations
