-- Leads that pass under each combination of thresholds.
SELECT foir_pct, max_lenders, min_score, (SELECT count(*) FROM policy_checks) AS n_leads, (
    SELECT count(*)
    FROM policy_checks JOIN lead_lenders USING (lead_id) JOIN leads USING (lead_id)
    WHERE exposure_ok AND overdue_ok AND round(first_foir * 100) <= foir_pct
        AND lenders <= max_lenders AND coalesce(credit_score < 300 OR credit_score >= min_score, true)
) AS n_passed
FROM (
    SELECT *, unnest([600, 650, 700]) AS min_score
    FROM (
        SELECT *, unnest([2, 3, 4]) AS max_lenders
        FROM (SELECT unnest([40, 45, 50, 55, 60]) AS foir_pct)
    )
)
