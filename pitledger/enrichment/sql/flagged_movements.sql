SELECT movement_id, dump_id, recorded_at, source_site, source_name, dest_name, haul_name,
    haul_ext_id, load_name, load_ext_id, is_active, shot, tonnes, remark, is_required,
    scenario_code, source_key
FROM movements
WHERE is_required = 1
