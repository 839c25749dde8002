-- uses: flagged_movements, assign_categories, spotted_dump_verdicts
WITH labelled AS (
    SELECT movement_id, v.description AS source_description,
        CASE
            WHEN v.description IS NULL OR m.dump_id IS NULL THEN NULL
            WHEN d.verdict IS NOT NULL THEN d.verdict
            WHEN contains(lower(v.description), 'waste') THEN 'Waste'
            ELSE 'Ore'
        END AS ore_waste
    FROM flagged_movements m
    JOIN assign_categories c USING (movement_id)
    LEFT JOIN vocab v ON v.entry_id = c.source_category_id AND v.family_code = 1
    LEFT JOIN spotted_dump_verdicts d ON d.dump_id = m.dump_id
)
SELECT *, (
    SELECT min(entry_id) FROM vocab
    WHERE family_code = 15 AND lower(rtrim(label, ' ')) = lower(ore_waste)
) AS ore_waste_id
FROM labelled
