-- Each lead's exposure limit under the no-hit policy.
WITH pairs AS (
    SELECT upper(branch[1]) || lower(branch[2:]) AS branch, product,
        arg_max(good_limit, row_seq) AS good_limit, arg_max(bad_limit, row_seq) AS bad_limit
    FROM policy_sheet WHERE sheet = 'master' GROUP BY 1, 2
), looked_up AS (
    SELECT *, if(tier = 'good', good_limit, bad_limit) AS own_limit
    FROM (
        SELECT lead_id, tier, product, upper($trimmed(state_name)) AS state_key,
            if($on_list(state_name, special_state), 'Mt_' || lower(branch_name), branch) AS branch
        FROM leads JOIN prepared_leads USING (lead_id) JOIN score_tiers USING (lead_id)
    )
    LEFT JOIN pairs USING (branch, product)
), unseen AS (
    SELECT branch, product, state_key AS first_state
    FROM looked_up
    WHERE own_limit IS NULL AND good_limit IS NULL AND branch = $trimmed(branch)
    QUALIFY row_number() OVER (PARTITION BY branch, product ORDER BY lead_id) = 1
)
SELECT lead_id, branch, tier,
    coalesce(own_limit, if(tier = 'good', good_default, bad_default)) AS exposure_limit
FROM looked_up
LEFT JOIN unseen USING (branch, product)
LEFT JOIN state_defaults d ON d.state_key = first_state AND product_key = product
