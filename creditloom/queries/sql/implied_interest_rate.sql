-- The rate that each open loan's instalment implies, found by bisection.
WITH RECURSIVE loans AS (
    SELECT row_seq, lead_id, sanction_amount AS s, installment_amount AS i, no_of_installments AS n,
        $number(interest_rate) AS stated,
        CASE
            WHEN $missing(term_frequency) OR term_frequency IN ('0', 'Monthly') THEN 12
            WHEN term_frequency = 'Weekly' THEN 48 WHEN term_frequency = 'Bi-weekly' THEN 24
            WHEN term_frequency = 'Bimonthly' THEN 6 WHEN term_frequency = 'Quarterly' THEN 4
            WHEN term_frequency = 'Semiannually' THEN 2 WHEN term_frequency = 'Annually' THEN 1
            END AS periods,
        CASE WHEN 1000 * i * n <= 1001 * s THEN 'no_interest' WHEN i >= s THEN 'lump_sum'
            ELSE 'solved' END AS fit
    FROM tradelines
    WHERE date_closed IS NULL AND s > 0 AND i > 0 AND n >= 2 AND periods IS NOT NULL
), bisection(row_seq, s, i, n, r, width) AS (
    SELECT row_seq, s, i, n, 0.5::DOUBLE, 0.25::DOUBLE FROM loans WHERE fit = 'solved'
    UNION ALL
    SELECT row_seq, s, i, n, if($pay(r, n, s) > i, r - width, r + width), width / 2
    FROM bisection WHERE width > 1e-16
)
SELECT row_seq, lead_id, fit, 100 * r * periods AS implied_pct,
    CASE WHEN stated >= 1 THEN stated WHEN stated > 0 THEN stated * 100 END AS reported_pct
FROM loans LEFT JOIN (SELECT row_seq, r FROM bisection WHERE width <= 1e-16) USING (row_seq)
