SELECT senderName, location,
       arg_max(__time, struct_pack(t := __time, r := record, o := "offset")) AS __time,
       arg_max(maxWifi, struct_pack(t := __time, r := record, o := "offset")) AS maxWifi,
       arg_max(minWifi, struct_pack(t := __time, r := record, o := "offset")) AS minWifi,
       arg_max(avgWifi, struct_pack(t := __time, r := record, o := "offset")) AS avgWifi,
       arg_max(readings, struct_pack(t := __time, r := record, o := "offset")) AS readings
FROM stats GROUP BY senderName, location
