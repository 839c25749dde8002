-- uses: routed_movements
SELECT movement_id,
    CASE
        WHEN source_type = 4 AND dest_type IN (6, 7) THEN 'mining'
        WHEN source_type = 4 AND dest_type = 20 THEN 'direct_feed'
        WHEN source_type IN (6, 7) AND dest_type IN (6, 7) THEN 'rehandle'
        WHEN source_type IN (6, 7) AND dest_type = 20 THEN 'reclaim'
        WHEN source_type IN (33, 41) AND dest_type IN (33, 41) THEN 'ac_rehandle'
        WHEN source_type IN (33, 41) AND dest_type IN (12, 13, 28) THEN 'ac_to_opf'
    END AS movement_class,
    if(movement_class = 'mining', 1, NULL) AS is_mining,
    if(movement_class = 'direct_feed', 1, NULL) AS is_direct_feed,
    if(movement_class = 'rehandle', 1, NULL) AS is_rehandle,
    if(movement_class = 'reclaim', 1, NULL) AS is_reclaim,
    if(movement_class = 'ac_rehandle', 1, NULL) AS is_ac_rehandle,
    if(movement_class = 'ac_to_opf', 1, NULL) AS is_ac_to_opf
FROM routed_movements
