SELECT * FROM poses
