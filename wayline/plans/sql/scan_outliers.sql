WITH messages AS (
    SELECT DISTINCT ON (kafkaPartition, kafkaOffset) kafkaPartition, kafkaOffset, senderName, location, lower(trim(location, ' ')) AS room,
           list_filter(map_entries(wifiData), lambda e: e.value BETWEEN -90 AND -30) AS heard
    FROM sensor_messages
), hearing AS (
    SELECT * FROM messages WHERE len(heard) > 0
), points AS (
    SELECT DISTINCT unnest(heard).key AS ap FROM hearing
), signals AS (
    SELECT kafkaPartition, kafkaOffset, senderName, location, room, ap,
           coalesce(list_extract(list_transform(list_filter(heard, lambda e: e.key = ap), lambda e: e.value), 1), -90)::DOUBLE AS signal
    FROM hearing CROSS JOIN points
), usual AS (
    SELECT room, ap, avg(signal) AS usual FROM signals GROUP BY ALL
), distances AS (
    SELECT kafkaPartition, kafkaOffset, senderName, location, room, sqrt(sum((signal - usual) ** 2)) AS distance
    FROM signals JOIN usual USING (room, ap) GROUP BY ALL
), limits AS (
    SELECT room, avg(distance) + 2.5 * stddev_pop(distance) AS "limit" FROM distances GROUP BY room HAVING count(*) >= 8
)
SELECT kafkaPartition, kafkaOffset, senderName, location, room, distance, "limit"
FROM distances JOIN limits USING (room) WHERE distance > "limit" + 1e-7
