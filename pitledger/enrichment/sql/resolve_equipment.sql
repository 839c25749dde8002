-- uses: flagged_movements, external_ids
SELECT movement_id,
    (SELECT min(equip_id) FROM external_ids
        WHERE name_key = lower(rtrim(haul_name, ' ')) AND ext_id = haul_ext_id) AS haul_equip_id,
    (SELECT min(equip_id) FROM external_ids
        WHERE name_key = lower(rtrim(load_name, ' ')) AND ext_id = load_ext_id) AS load_equip_id
FROM flagged_movements
