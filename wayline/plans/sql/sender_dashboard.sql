, pose_rows AS (SELECT senderName, __time FROM odometry WHERE origin = 'speed'),
names AS (SELECT senderName FROM distance UNION SELECT senderName FROM stats UNION SELECT senderName FROM pose_rows),
d AS (SELECT senderName, arg_max(distance, struct_pack(t := __time, r := record, o := "offset")) AS distance
      FROM distance GROUP BY senderName),
s AS (SELECT senderName, max(maxWifi) AS maxWifi, min(minWifi) AS minWifi,
             arg_max(avgWifi, struct_pack(t := __time, r := record, o := "offset", l := location))
                 FILTER (WHERE avgWifi IS NOT NULL) AS latestAvg
      FROM stats GROUP BY senderName),
p AS (SELECT senderName, max(__time) AS lastPose FROM pose_rows GROUP BY senderName)
SELECT n.senderName, d.distance, s.maxWifi, s.minWifi, s.latestAvg, p.lastPose
FROM names n LEFT JOIN d USING (senderName) LEFT JOIN s USING (senderName) LEFT JOIN p USING (senderName)
