-- uses: enrich_movements, grow_alias_dictionary
SELECT movement_id, is_required, shot, scenario_code, source_key, source_unit_id, dest_unit_id,
    haul_equip_id, load_equip_id, load_attr_id, smex_attr_id, shift_id, crusher_unit_id,
    source_category_id, dest_category_id, zone_id, zone_attr_id, ore_waste_id, shift_date,
    is_valid_mining, is_valid_direct_feed, is_valid_rehandle, is_valid_reclaim,
    is_valid_ac_rehandle, is_valid_ac_to_opf,
    (SELECT count(*) FROM grow_alias_dictionary) AS alias_rows
FROM enrich_movements
