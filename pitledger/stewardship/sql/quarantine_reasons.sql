-- uses: routed_movements, validate_movements, resolve_equipment, assign_loader_attributes
-- uses: assign_shifts
SELECT movement_id, movement_class,
    concat_ws(',',
        if(source_unit_id IS NULL, 'source', NULL),
        if(dest_unit_id IS NULL, 'destination', NULL),
        if(source_unit_id IS NOT NULL AND dest_unit_id IS NOT NULL AND movement_class IS NULL,
            'no_class', NULL),
        if(haul_equip_id IS NULL, 'hauler', NULL),
        if(shift_id IS NULL, 'shift', NULL),
        if(movement_class IN ('mining', 'direct_feed', 'rehandle') AND load_attr_id IS NULL,
            'loader', NULL),
        if(movement_class IN ('mining', 'direct_feed', 'rehandle') AND smex_attr_id IS NULL,
            'smex', NULL)) AS reasons,
    tonnes
FROM routed_movements
JOIN validate_movements USING (movement_id)
JOIN resolve_equipment USING (movement_id)
JOIN assign_loader_attributes USING (movement_id)
JOIN assign_shifts USING (movement_id)
WHERE NOT is_valid
