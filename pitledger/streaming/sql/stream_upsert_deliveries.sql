-- uses: latest_deliveries
SELECT * FROM latest_deliveries
