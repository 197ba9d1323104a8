-- uses: nexus_tracking
SELECT * EXCLUDE (nexus_crossed),
       if(nexus_crossed = 1, 'NEXUS THRESHOLD CROSSED', '') AS nexus_status
FROM nexus_tracking
