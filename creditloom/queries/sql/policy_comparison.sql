-- Leads per pair of outcomes under the two policies.
SELECT coalesce(s.decision, '(none)') AS standard_label, n.decision AS no_hit_label,
    count(*) AS n_leads, count(*) FILTER (fresh_no_hit) AS n_fresh_no_hit,
    coalesce(sum(s.exposure), 0) AS standard_exposure, sum(n.exposure) AS no_hit_exposure,
    coalesce(sum(s.total_installment), 0) AS standard_installment,
    sum(n.total_installment) AS no_hit_installment
FROM underwrite_no_hit n JOIN prepared_leads USING (lead_id) LEFT JOIN underwrite s USING (lead_id)
GROUP BY 1, 2
