SELECT * FROM channel_lake WHERE year = 2024 AND month = 1 AND day IN (5, 6)
