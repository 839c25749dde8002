-- uses: routed_movements, validate_movements
SELECT lower(rtrim(source_site, ' ')) AS site_key, CAST(recorded_at AS DATE) AS recorded_date,
    count(*) AS loads,
    count(*) FILTER (source_tier = 'alias') AS source_alias,
    count(*) FILTER (source_tier = 'direct') AS source_direct,
    count(*) FILTER (source_tier = 'spotted') AS source_spotted,
    count(*) FILTER (source_tier IS NULL) AS source_unresolved,
    count(*) FILTER (dest_tier = 'alias') AS dest_alias,
    count(*) FILTER (dest_tier = 'direct') AS dest_direct,
    count(*) FILTER (dest_tier IS NULL) AS dest_unresolved,
    count(*) FILTER (is_valid) / count(*) AS valid_share
FROM routed_movements JOIN validate_movements USING (movement_id)
GROUP BY ALL
