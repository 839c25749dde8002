-- uses: standing_movements, assign_crushers, assign_shifts, assign_categories, classify_movements
WITH feeds AS (
    SELECT crusher_unit_id, shift_date, shift_id, source_category_id, count(*) AS loads,
        CAST(sum(m.tonnes) AS DECIMAL(18, 2)) AS tonnes,
        CAST(sum(if(is_direct_feed = 1, m.tonnes, 0)) AS DECIMAL(18, 2)) AS direct_feed_tonnes
    FROM standing_movements m
    JOIN assign_crushers USING (movement_id)
    JOIN assign_shifts USING (movement_id)
    JOIN assign_categories USING (movement_id)
    JOIN classify_movements USING (movement_id)
    WHERE m.tonnes > 0 AND crusher_unit_id IS NOT NULL
        AND shift_date IS NOT NULL AND shift_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    tonnes::DOUBLE / sum(tonnes) OVER (PARTITION BY crusher_unit_id, shift_date, shift_id)
        AS blend_share
FROM feeds
