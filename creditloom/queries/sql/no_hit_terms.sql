-- Each account's rate, tenure and principal under the no-hit policy.
SELECT row_seq,
    CASE
        WHEN institution = 'Loan Against Shares / Securities' THEN 0.1 / 12
        WHEN annual_rate >= 1 THEN annual_rate / 1200
        ELSE annual_rate / 12 END AS monthly_rate,
    CASE
        WHEN mfi AND sanction <= 10000 AND reported_count <= 3 THEN 4
        WHEN mfi AND sanction > 50000 AND reported_count <= 10 THEN 52
        WHEN mfi AND sanction > 25000 AND reported_count <= 10 THEN 26
        WHEN mfi AND sanction > 10000 AND reported_count <= 10 THEN 12
        WHEN retail AND reported_count <= 0 THEN coalesce(default_tenure, 0)
        ELSE greatest(reported_count, 0) END AS payment_count,
    payment_count * CASE
        WHEN (retail OR mfi) AND frequency = 'Annually' THEN 12
        WHEN (retail OR mfi) AND frequency = 'Semiannually' THEN 6
        WHEN retail AND frequency = 'Quarterly' THEN 3
        WHEN mfi AND frequency = 'Weekly' THEN 0.25
        WHEN mfi AND frequency = 'Bi-weekly' THEN 0.5
        WHEN mfi AND frequency = 'Bimonthly' THEN 2
        WHEN mfi AND frequency = 'Daily' THEN 30
        ELSE 1 END AS months,
    if(sanction = 0 OR $on_list(institution, housing) AND age BETWEEN 41 AND 59,
        balance, least(sanction, balance)) AS principal
FROM no_hit_tradelines JOIN account_context USING (row_seq)
