-- Each fresh lead's tier, and the policy sheet's limit for it.
SELECT lead_id, branch_key, product_key, tier, if(tier = 'good', good_limit, bad_limit) AS stored_limit
FROM (
    SELECT lead_id, upper($trimmed(branch)) AS branch_key, upper($trimmed(product)) AS product_key
    FROM prepared_leads WHERE fresh
)
JOIN score_tiers USING (lead_id)
LEFT JOIN branch_limits USING (branch_key, product_key)
