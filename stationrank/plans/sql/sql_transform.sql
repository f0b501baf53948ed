SELECT name, hotness FROM scores
