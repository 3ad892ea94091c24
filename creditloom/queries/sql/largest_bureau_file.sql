-- The accounts of the lead that has the most.
SELECT * FROM tradelines
WHERE lead_id = (SELECT lead_id FROM tradelines GROUP BY lead_id ORDER BY count(*) DESC, lead_id LIMIT 1)
