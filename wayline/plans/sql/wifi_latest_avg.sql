SELECT arg_max(avgWifi, struct_pack(t := __time, r := record, o := "offset", l := location)) AS avgWifi
FROM stats WHERE senderName = 'rover-hq-01' AND avgWifi IS NOT NULL
