-- Default limits for the branch and product pairs that the sheet lacks.
SELECT branch_key, p.product_key, first_lead_id,
    coalesce(good_default, 200000) AS good_limit, coalesce(bad_default, 175000) AS bad_limit,
    coalesce($figure(p.product_key, overdue_limit), 0) AS overdue_limit
FROM (
    SELECT branch_key, product_key, min(lead_id) AS first_lead_id
    FROM stored_limits LEFT JOIN branch_limits USING (branch_key, product_key)
    WHERE branch_key IS NOT NULL AND product_key IS NOT NULL
        AND stored_limit IS NULL AND good_limit IS NULL
    GROUP BY ALL
) p
JOIN leads ON lead_id = first_lead_id
LEFT JOIN state_defaults d ON d.product_key = p.product_key AND state_key = upper($trimmed(state_name))
