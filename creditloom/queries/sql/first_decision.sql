-- Each fresh lead's first label and all its grounds for rejection.
SELECT lead_id,
    coalesce(failures[1], if(foir_ok, 'Approve', 'Approve After Income Reassessment')) AS first_label,
    coalesce(array_to_string(failures, ' & '), '') AS first_reasons
FROM (
    SELECT lead_id, foir_ok, list_filter([
        CASE WHEN NOT overdue_ok THEN 'Overdue&WriteOff' END,
        CASE WHEN NOT lenders_ok THEN 'More than 3 Lenders' END,
        CASE WHEN NOT exposure_ok THEN 'High Outstanding' END,
        CASE WHEN credit_score >= 300 AND credit_score < 650 THEN 'Poor Credit Score' END,
        CASE WHEN NOT foir_ok AND first_income > 25000 THEN 'FOIR' END
    ], lambda failure: failure IS NOT NULL) AS failures
    FROM policy_checks JOIN leads USING (lead_id)
)
