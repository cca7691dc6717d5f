SELECT senderName,
       arg_max(__time, struct_pack(t := __time, r := record, o := "offset")) AS __time,
       arg_max(distance, struct_pack(t := __time, r := record, o := "offset")) AS distance
FROM distance GROUP BY senderName
