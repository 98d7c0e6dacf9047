-- Each labelled row's class as the status name shown to users.
SELECT date, occupancy,
       CASE occupancy WHEN 1 THEN 'Occupied' WHEN 0 THEN 'Not Occupied' ELSE CAST(occupancy AS VARCHAR) END AS status
FROM occupancy_samples
