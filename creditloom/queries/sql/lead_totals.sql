-- Each fresh lead's arrears and instalment totals.
SELECT lead_id, count(row_seq) AS accounts,
    round(coalesce(sum(past_due) FILTER (in_overdue), 0), 6) AS mfi_past_due,
    round(coalesce(sum(base_emi), 0), 6) AS base_total,
    round(coalesce(sum(final_emi) FILTER (duplicate_rank = 1), 0), 6) AS final_total,
    round(coalesce(sum(adjusted_emi), 0), 6) AS adjusted_total
FROM prepared_leads l
LEFT JOIN scored_accounts USING (lead_id)
WHERE l.fresh
GROUP BY lead_id
