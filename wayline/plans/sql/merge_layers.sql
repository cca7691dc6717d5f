SELECT __time, senderName, location, seq, frame_id, secs, nanoSecs, positionX, positionY, positionZ, orientationX,
       orientationY, orientationZ, orientationW, origin
FROM odometry
