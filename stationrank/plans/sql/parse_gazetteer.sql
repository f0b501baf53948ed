SELECT * FROM places
