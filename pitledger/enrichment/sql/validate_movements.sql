-- uses: classify_movements, resolve_equipment, assign_loader_attributes, assign_shifts
SELECT movement_id, movement_class,
    movement_class IS NOT NULL AND haul_equip_id IS NOT NULL AND shift_id IS NOT NULL
        AND (movement_class NOT IN ('mining', 'direct_feed', 'rehandle')
            OR (load_attr_id IS NOT NULL AND smex_attr_id IS NOT NULL)) AS is_valid,
    if(is_valid, is_mining, NULL) AS is_valid_mining,
    if(is_valid, is_direct_feed, NULL) AS is_valid_direct_feed,
    if(is_valid, is_rehandle, NULL) AS is_valid_rehandle,
    if(is_valid, is_reclaim, NULL) AS is_valid_reclaim,
    if(is_valid, is_ac_rehandle, NULL) AS is_valid_ac_rehandle,
    if(is_valid, is_ac_to_opf, NULL) AS is_valid_ac_to_opf
FROM classify_movements
JOIN resolve_equipment USING (movement_id)
JOIN assign_loader_attributes USING (movement_id)
JOIN assign_shifts USING (movement_id)
