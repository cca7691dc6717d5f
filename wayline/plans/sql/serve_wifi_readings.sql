SELECT __time, senderName, location, odomData, timestampFind, wifiAvg, "partition", "offset" FROM readings
