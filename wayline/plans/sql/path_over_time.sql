SELECT __time, positionX, positionY, senderName FROM odometry
WHERE senderName = 'rover-hq-01' AND __time >= TIMESTAMPTZ '2025-03-29 00:00:00+00' - INTERVAL 7 DAY
