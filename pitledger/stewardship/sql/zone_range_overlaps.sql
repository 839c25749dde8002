-- uses: build_zone_ranges
SELECT a.measure_id AS first_measure_id, b.measure_id AS second_measure_id, operation_id, pit_id,
    greatest(a.start_shot, b.start_shot) AS overlap_start,
    least(a.end_shot, b.end_shot) AS overlap_end,
    least(a.zone_id, b.zone_id) AS winning_zone_id,
    greatest(a.zone_id, b.zone_id) AS losing_zone_id
FROM build_zone_ranges a JOIN build_zone_ranges b USING (operation_id, pit_id)
WHERE a.measure_id < b.measure_id AND a.zone_id <> b.zone_id AND overlap_start <= overlap_end
