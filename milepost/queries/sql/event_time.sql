-- uses: reports
SELECT arrival_no, time, time::BIGINT * 1000 AS event_ms FROM reports
