SELECT min(minWifi) AS minWifi FROM stats WHERE senderName = 'rover-hq-01'
