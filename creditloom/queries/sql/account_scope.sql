-- Why a kind of loan is left out under either policy, and its caps per 1,000 sanctioned.
SELECT row_seq,
    CASE
        WHEN $on_list(institution, unregistered) THEN 'Not a registered entity'
        WHEN institution = 'Other' THEN 'Unrecognized Loan'
        WHEN $on_list(institution, gold) AND coalesce(year(date_opened), 1970) < 2023
            THEN 'Old Gold Loan'
        WHEN cb_type = 'CCR- MFI' AND NOT $on_list(institution, home)
            AND coalesce(year(date_opened), 1970) < 2022 THEN 'Old Loan'
        WHEN institution IN ('Tractor Loan', 'Commercial Vehicle Loan') THEN 'Guarantor'
        WHEN institution = 'Construction Equipment Loan' THEN 'Not Considered' END AS out_of_scope_as,
    CASE institution
        WHEN 'Consumer Loan' THEN [65, 40, 30]
        WHEN 'Business Loan - Unsecured' THEN [55, 50, 40]
        WHEN 'Two-Wheeler Loan' THEN [35, 30, 30]
        WHEN 'Personal Loan' THEN [55, 35, 25]
        WHEN 'Auto Loan (Personal)' THEN [35, 30, 20]
        WHEN 'Business Loan - Secured' THEN [35, 25, 25]
        WHEN 'Housing Loan' THEN [10, 10, 10] END AS factors
FROM tradelines
