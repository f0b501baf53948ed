SELECT * FROM pairs
