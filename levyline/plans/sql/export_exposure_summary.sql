-- uses: exposure_summary
SELECT * FROM exposure_summary
