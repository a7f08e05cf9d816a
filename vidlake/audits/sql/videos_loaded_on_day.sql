SELECT * FROM video_lake WHERE day = 6
