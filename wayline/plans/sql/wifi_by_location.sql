SELECT location,
       arg_max(avgWifi, struct_pack(t := __time, r := record, o := "offset")) AS avgWifi,
       arg_max(minWifi, struct_pack(t := __time, r := record, o := "offset")) AS minWifi,
       arg_max(maxWifi, struct_pack(t := __time, r := record, o := "offset")) AS maxWifi
FROM stats WHERE senderName = 'rover-hq-01' GROUP BY location ORDER BY location
