SELECT senderName,
       arg_max(secs, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS secs,
       arg_max(nanoSecs, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS nanoSecs,
       arg_max(seq, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS seq,
       arg_max(positionX, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS positionX,
       arg_max(positionY, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS positionY,
       arg_max(positionZ, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS positionZ,
       arg_max(timestampKafkaIn, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS timestampKafkaIn,
       arg_max(location, struct_pack(a := secs, b := nanoSecs, c := seq, d := positionX, e := positionY, f := positionZ, g := timestampKafkaIn, h := location)) AS location
FROM kept GROUP BY senderName
