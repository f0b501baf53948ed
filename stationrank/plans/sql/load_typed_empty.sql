SELECT station_id, obs_date, reading FROM readings_all WHERE file_name = 'by_year/2018.csv.gz'
