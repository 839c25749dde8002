-- uses: enrich_movements, validate_movements
SELECT movement_id, movement_class, is_valid AS released, source_key, scenario_code, shift_date,
    tonnes, source_unit_id, dest_unit_id, haul_equip_id, load_equip_id, load_attr_id, smex_attr_id,
    shift_id, crusher_unit_id, source_category_id, dest_category_id, zone_id, zone_attr_id,
    ore_waste_id
FROM enrich_movements JOIN validate_movements USING (movement_id)
