SELECT u.unit_id, bench.unit_id AS bench_id, pit.unit_id AS pit_id, pit.parent_id AS operation_id
FROM units u
JOIN units bench ON bench.unit_id = u.parent_id
JOIN units pit ON pit.unit_id = bench.parent_id
