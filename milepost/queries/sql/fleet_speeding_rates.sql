-- uses: reports
SELECT CASE WHEN v.vid IS NULL THEN 'unregistered' WHEN fleet_id IS NULL THEN 'private'
            ELSE 'fleet' END AS owner_kind,
       fleet_id, count(DISTINCT r.vid) AS n_vehicles, count(*) AS n_reports,
       count(*) FILTER (spd > 90) AS n_fines,
       count(DISTINCT r.vid) FILTER (spd > 90) AS n_fined_vehicles,
       n_fines / n_reports AS fine_share
FROM reports r
LEFT JOIN vehicles v ON v.vid = r.vid
GROUP BY owner_kind, fleet_id
