-- uses: trips
SELECT * EXCLUDE (entered) FROM trips
