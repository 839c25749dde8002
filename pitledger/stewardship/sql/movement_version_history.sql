WITH deliveries AS (
    SELECT DISTINCT movement_id, delivery_id, landed_at,
        [dump_id::VARCHAR, recorded_at::VARCHAR, source_site, source_name, dest_name, haul_name,
            haul_ext_id::VARCHAR, load_name, load_ext_id::VARCHAR, is_active::VARCHAR, shot,
            tonnes::VARCHAR, remark] AS feed
    FROM raw_movements
    WHERE movement_id IS NOT NULL
), starts AS (
    SELECT *, lag(feed) OVER (PARTITION BY movement_id ORDER BY landed_at, delivery_id) AS earlier
    FROM deliveries
    QUALIFY feed IS DISTINCT FROM earlier
)
SELECT movement_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, delivery_id,
    landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to,
    if(earlier IS NULL, NULL, array_to_string(list_filter(
        ['dump_id', 'recorded_at', 'source_site', 'source_name', 'dest_name', 'haul_name',
            'haul_ext_id', 'load_name', 'load_ext_id', 'is_active', 'shot', 'tonnes', 'remark'],
        lambda name, i: feed[i] IS DISTINCT FROM earlier[i]), ',')) AS changed_columns
FROM starts
WINDOW in_order AS (PARTITION BY movement_id ORDER BY landed_at, delivery_id)
