SELECT * FROM city_rank
