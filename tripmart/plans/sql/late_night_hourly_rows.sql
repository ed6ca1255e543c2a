SELECT * FROM hourly WHERE pickup_hour_of_day BETWEEN 0 AND 5
