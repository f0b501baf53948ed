SELECT * FROM hot_days
