-- uses: apply_ore_spotting, spotted_meanings
WITH sightings AS (
    SELECT m.movement_id, m.dump_id, lower(rtrim(x.spotted, ' ')) AS code
    FROM movements m
    LEFT JOIN apply_ore_spotting s USING (movement_id)
    JOIN spotting_matrix x ON lower(rtrim(x.converted, ' ')) = lower(rtrim(
        left(string_split(if(m.is_required = 1, s.spotted_name, m.spotted_name), '_')[4], 2), ' '))
    WHERE m.dump_id IS NOT NULL
        AND starts_with(lower(m.source_site), 'cinder crag')
        AND lower(rtrim(x.site, ' ')) = 'cc'
)
SELECT dump_id, if(bool_or(is_waste), 'Waste', 'Ore') AS verdict,
    count(DISTINCT movement_id) AS witnesses
FROM sightings JOIN spotted_meanings USING (code)
GROUP BY dump_id
