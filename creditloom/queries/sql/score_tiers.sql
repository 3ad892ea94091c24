-- Which of a pair's two limits applies to each lead.
SELECT lead_id,
    CASE
        WHEN product = 'CTL' THEN 'bad'
        WHEN credit_score < 100 OR credit_score > 699 AND credit_score < 901 THEN 'good'
        ELSE 'bad' END AS tier
FROM leads JOIN prepared_leads USING (lead_id)
