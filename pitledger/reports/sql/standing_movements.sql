-- uses: routed_movements
SELECT * FROM routed_movements WHERE is_active = 1
