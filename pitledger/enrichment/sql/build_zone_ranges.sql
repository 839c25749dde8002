SELECT * FROM (
    SELECT s.measure_id, s.item_id, i.unit_id AS operation_id, s.unit_id AS pit_id,
        s.quantity AS start_shot,
        (SELECT max(e.quantity) FROM item_measures e
            WHERE e.item_id = s.item_id AND e.kind_code = 36) AS end_shot,
        (SELECT min(a.zone_id) FROM measure_attrs a
            WHERE a.measure_id = s.measure_id AND a.attr_code = 7) AS zone_id
    FROM item_measures s JOIN line_items i USING (item_id)
    WHERE s.kind_code = 35 AND i.type_code = 19 AND i.enabled <> 0
)
WHERE start_shot IS NOT NULL AND end_shot IS NOT NULL
