-- uses: standing_movements, assign_shifts
WITH used AS (
    FROM standing_movements JOIN assign_shifts USING (movement_id)
    WHERE tonnes > 0 AND shift_date IS NOT NULL
), entries AS (
    SELECT dest_unit_id AS unit_id, shift_date, tonnes FROM used WHERE dest_type IN (6, 7, 33, 41)
    UNION ALL
    SELECT source_unit_id, shift_date, -tonnes FROM used WHERE source_type IN (6, 7, 33, 41)
)
SELECT unit_id, shift_date,
    CAST(sum(greatest(tonnes, 0)) AS DECIMAL(18, 2)) AS tonnes_in,
    CAST(sum(greatest(-tonnes, 0)) AS DECIMAL(18, 2)) AS tonnes_out,
    CAST(sum(sum(tonnes)) OVER (PARTITION BY unit_id ORDER BY shift_date) AS DECIMAL(18, 2))
        AS closing_tonnes
FROM entries
GROUP BY unit_id, shift_date
