-- Which applications need their income changed, and to what.
SELECT row_seq, lead_id, prior_income, disbursed_on, listed,
    coalesce(i / nullif(h, 0), 0) AS foir,
    route IS NULL AND (foir > 0.5 OR coalesce(prior_income > h, false)) AS needs_change,
    CASE
        WHEN needs_change AND prior_income > coalesce(h, 0)
            THEN greatest($half_even(needed, 100), prior_income)
        WHEN needs_change THEN $half_even(needed, 100)
        WHEN listed THEN coalesce(h, 0)
        WHEN coalesce(h, 0) < 13000 THEN 13000 END AS target_income
FROM (
    SELECT row_seq, lead_id, route, prior_income, disbursed_on,
        coalesce(cust_id IN (SELECT cust_id FROM lead_lists WHERE list_name = 'override'), false)
            AS listed,
        coalesce($number(revised_installment), 0) AS i, $number(household_income) AS h,
        least(i / 0.47, if(i < 12500, 25000, NULL), if(i < 36500, 75000, NULL)) AS needed
    FROM route_leads
    JOIN applications USING (row_seq, lead_id)
    LEFT JOIN first_disbursements USING (cust_id)
    WHERE route IS DISTINCT FROM 'Model Run'
)
