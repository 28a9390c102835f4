-- uses: frames
SELECT first_time AS time1, time AS time2, vid, xway, first_seg AS seg, dir, pos
FROM frames
WHERE stationary
