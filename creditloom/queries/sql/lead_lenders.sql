-- Each fresh lead's number of other microfinance lenders.
SELECT l.lead_id, count(a.lead_id) AS lenders
FROM prepared_leads l
LEFT JOIN (
    SELECT DISTINCT lead_id, lender
    FROM scored_accounts LEFT JOIN lender_of_institution USING (institution)
    WHERE in_lenders AND NOT $on_list(lender, home)
) a ON a.lead_id = l.lead_id
WHERE fresh
GROUP BY l.lead_id
