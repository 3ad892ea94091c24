-- The pairs and tiers without a limit under the no-hit policy.
SELECT l.branch AS branch_key, product AS product_key, tier, count(*) AS n_leads
FROM no_hit_limits l JOIN prepared_leads USING (lead_id)
WHERE exposure_limit IS NULL
GROUP BY ALL
