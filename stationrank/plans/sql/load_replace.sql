SELECT loc_id, name, plz FROM places WHERE typ = 'Gemeinde' AND level = 6
