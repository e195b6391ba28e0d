SELECT * FROM located_races
