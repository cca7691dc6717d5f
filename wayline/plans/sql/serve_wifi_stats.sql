SELECT __time, senderName, location, maxWifi, minWifi, avgWifi, readings, record, "partition", "offset" FROM stats
