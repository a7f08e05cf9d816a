SELECT count(*) - count(COLUMNS(*)) FROM video_lake
