SELECT * EXCLUDE (dumped) FROM ${jobs/newest_rentals} WHERE dumped
