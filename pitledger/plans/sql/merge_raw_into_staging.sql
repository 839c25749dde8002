-- uses: merged_movements
SELECT movement_id, merge_action, dump_id, recorded_at, source_site, source_name, dest_name,
    haul_name, haul_ext_id, load_name, load_ext_id, is_active, shot, tonnes, remark, is_required,
    source_key, source_unit_id
FROM merged_movements
