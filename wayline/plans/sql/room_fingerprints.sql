WITH l AS (
    SELECT lower(trim(location)) AS room, wifiData FROM sensor_messages
), r AS (
    SELECT room, count(*) AS roomMessages FROM l GROUP BY room
), e AS (
    SELECT room, unnest(map_keys(wifiData)) AS ap, unnest(map_values(wifiData)) AS signal FROM l
), h AS (
    SELECT room, ap, count(*) AS heard, avg(signal::DOUBLE) AS meanSignal, min(signal)::DOUBLE AS minSignal,
           max(signal)::DOUBLE AS maxSignal
    FROM e WHERE signal > -127 AND signal < 0 GROUP BY room, ap
)
SELECT h.room, ap, heard, heard / roomMessages AS share, meanSignal, minSignal, maxSignal
FROM h JOIN r USING (room)
