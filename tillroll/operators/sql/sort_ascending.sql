-- same as trip_count
