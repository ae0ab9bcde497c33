SELECT * FROM taxi_trips WHERE passenger_count > 0
