-- uses: standing_movements, assign_categories
WITH flows AS (
    SELECT lower(rtrim(s.label, ' ')) AS source_label, lower(rtrim(d.label, ' ')) AS dest_label,
        count(*) AS loads, CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes
    FROM standing_movements
    JOIN assign_categories USING (movement_id)
    JOIN vocab s ON s.entry_id = source_category_id
    JOIN vocab d ON d.entry_id = dest_category_id
    GROUP BY ALL
)
SELECT *, loads / sum(loads) OVER (PARTITION BY source_label) AS load_share FROM flows
