SELECT max(maxWifi) AS maxWifi FROM stats WHERE senderName = 'rover-hq-01'
