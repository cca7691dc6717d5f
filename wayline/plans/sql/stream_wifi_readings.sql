SELECT timestampKafkaIn, senderName, location, odomData,
       CASE WHEN regexp_full_match(findTimestamp, '[+-]?[0-9]{1,19}')
             AND TRY_CAST(findTimestamp AS BIGINT) BETWEEN 0 AND 253402300799
            THEN strftime(make_timestamp(TRY_CAST(findTimestamp AS BIGINT) * 1000000), '%m-%d-%Y %H:%M:%S') END
           AS timestampFind,
       list_sum(map_values(wifiData))::DOUBLE / nullif(len(map_values(wifiData)), 0) AS wifiAvg
FROM sensor_messages
