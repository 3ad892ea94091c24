-- Failures per check.
SELECT count(*) FILTER (NOT exposure_ok) AS exposure_failed,
    count(*) FILTER (NOT overdue_ok) AS overdue_failed,
    count(*) FILTER (NOT lenders_ok) AS lenders_failed,
    count(*) FILTER (NOT foir_ok) AS foir_failed,
    count(*) FILTER (exposure_ok AND overdue_ok AND lenders_ok AND foir_ok) AS all_passed,
    count(*) AS n_leads
FROM policy_checks
