-- Each fresh lead's debt with other microfinance lenders.
SELECT *, round(ordinary + shg_group + shg_individual + loss, 6) AS exposure
FROM (
    SELECT lead_id,
        coalesce(sum(if(scaled AND $on_list(institution, scaled_balance), share, balance))
            FILTER (exposure_part = 'ordinary'), 0) AS ordinary,
        coalesce(sum(share) FILTER (exposure_part = 'shg_group'), 0) AS shg_group,
        coalesce(sum(share) FILTER (exposure_part = 'shg_individual'), 0) AS shg_individual,
        coalesce(sum(balance) FILTER (exposure_part = 'loss'), 0) AS loss
    FROM prepared_leads l
    LEFT JOIN scored_accounts USING (lead_id)
    WHERE l.fresh
    GROUP BY lead_id
)
