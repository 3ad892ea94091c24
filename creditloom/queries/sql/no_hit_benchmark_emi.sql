-- Each obligation lowered to the loan's cost on benchmark terms.
SELECT row_seq, lead_id,
    CASE
        WHEN shg_emi IS NOT NULL THEN shg_emi
        WHEN mfi AND NOT home THEN $pay(0.015::DOUBLE, months, principal)
        WHEN retail AND n > 0 THEN $pay(r, n, principal) END AS benchmark,
    least(base_emi, benchmark) AS lowered_emi
FROM (
    SELECT *,
        CASE
            WHEN institution = 'Loan Against Shares/ Securities' THEN 0.1
            WHEN NOT contains(interest_rate, '%') THEN $number(interest_rate) END AS bureau_rate,
        least(coalesce(default_rate, 0), if(bureau_rate > 0, bureau_rate, NULL)) AS yearly,
        if(yearly >= 1, yearly / 1200, yearly / 12) AS r,
        greatest(payment_count, CASE
            WHEN $on_list(institution, benchmark_count) THEN $figure(institution, benchmark_count)
            WHEN age IS NULL OR age <= 0 OR age = 1 AND institution = 'Housing Loan' THEN 360
            WHEN $on_list(institution, housing) AND age > 40 THEN if(age < 60, (60 - age) * 12, 120)
            ELSE coalesce(default_tenure, reported_count) END
        ) * CASE frequency WHEN 'Annually' THEN 12 WHEN 'Semiannually' THEN 6
            WHEN 'Quarterly' THEN 3 ELSE 1 END AS n
    FROM no_hit_tradelines
    JOIN account_context USING (row_seq)
    JOIN no_hit_terms USING (row_seq)
    JOIN no_hit_base_emi USING (row_seq, lead_id)
)
