SELECT __time, positionX, positionY, senderName, secs, nanoSecs, seq FROM odometry
WHERE senderName = 'rover-hq-01'
ORDER BY __time DESC NULLS LAST, secs DESC NULLS LAST, nanoSecs DESC NULLS LAST, seq DESC NULLS LAST
LIMIT 50
