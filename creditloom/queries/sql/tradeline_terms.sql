-- Each account's rate, principal and tenure under the standard policy.
SELECT row_seq, if(annual_rate >= 1, annual_rate / 1200, annual_rate / 12) AS monthly_rate,
    principal, payments * factor AS months,
    CASE
        WHEN retail AND age BETWEEN 41 AND 59 AND $on_list(institution, housing) THEN (60 - age) * 12
        WHEN retail AND age >= 60 THEN coalesce($figure(institution, senior_count), payments)
        ELSE payments END * factor AS age_months
FROM (
    SELECT *, if(sanction = 0, balance, sanction) AS principal,
        CASE
            WHEN reported_count > 10 THEN reported_count
            WHEN retail AND default_tenure > 0 THEN default_tenure
            WHEN principal > 80000 THEN 52 WHEN principal > 50000 THEN 32
            WHEN principal > 25000 THEN 20 WHEN principal > 10000 THEN 10 ELSE 4 END AS payments,
        CASE
            WHEN retail AND frequency = 'Annually' THEN 12
            WHEN retail AND frequency = 'Semiannually' THEN 6
            WHEN retail AND frequency = 'Quarterly' THEN 3
            WHEN mfi AND frequency = 'Weekly' THEN 0.25
            WHEN mfi AND frequency = 'Bi-weekly' THEN 0.5
            WHEN mfi AND frequency = 'Bimonthly' THEN 2
            ELSE 1 END AS factor
    FROM clean_tradelines JOIN account_context USING (row_seq)
)
