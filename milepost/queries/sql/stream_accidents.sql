-- uses: accidents_arrival_order
SELECT * FROM accidents_arrival_order
