SELECT * FROM ${timed_records} WHERE passenger_count > 0
