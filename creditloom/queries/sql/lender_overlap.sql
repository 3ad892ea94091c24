-- The pairs of lenders that share leads.
WITH loans AS (
    SELECT *, count(*) OVER (PARTITION BY lender) AS reach
    FROM (
        SELECT DISTINCT lead_id, lender
        FROM tradelines JOIN lender_of_institution USING (institution)
        WHERE cb_type = 'CCR- MFI' AND date_closed IS NULL AND current_balance > 0
    )
)
SELECT a.lender AS lender_a, b.lender AS lender_b, count(*) AS shared_leads,
    a.reach AS leads_a, b.reach AS leads_b, count(*) / (a.reach + b.reach - count(*)) AS overlap
FROM loans a JOIN loans b ON a.lead_id = b.lead_id AND a.lender < b.lender
GROUP BY a.lender, b.lender, a.reach, b.reach
