-- uses: nexus_tracking
SELECT * FROM nexus_tracking
