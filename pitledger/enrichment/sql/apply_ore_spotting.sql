-- uses: flagged_movements
WITH coded AS (
    SELECT *, left(string_split(source_name, '_')[4], 2) AS code FROM flagged_movements
), ruled AS (
    SELECT *, (
        SELECT min(x.original)
        FROM spotting_matrix x
        WHERE lower(rtrim(x.site, ' ')) = 'cc'
            AND lower(rtrim(x.converted, ' ')) = lower(rtrim(m.code, ' '))
            AND lower(rtrim(m.source_site, ' ')) = 'cinder crag'
    ) AS original
    FROM coded m
)
SELECT movement_id,
    CASE
        WHEN original IS NULL THEN NULL
        WHEN code = '' THEN source_name
        ELSE regexp_replace(source_name, regexp_escape(code), replace(original, '\', '\\'), 'gi')
    END AS spotted_name
FROM ruled
