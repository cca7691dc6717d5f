SELECT __time, senderName, distance, record, "partition", "offset" FROM distance
