SELECT __time, wifiAvg FROM readings
WHERE senderName = 'rover-hq-01' AND __time <= TIMESTAMPTZ '2025-04-15 00:00:00+00' - INTERVAL 30 DAY
