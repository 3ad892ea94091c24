-- The last filled value of each term and key on the policy sheet.
SELECT term, term_key, text_value, number_value
FROM (
    SELECT row_seq, 'proposed_emi' AS term, product_list AS term_key, NULL::VARCHAR AS text_value,
        $number(undashed) AS number_value
    FROM (SELECT *, replace(proposed_emi, '-', '0') AS undashed FROM policy_sheet)
    WHERE proposed_emi IS NOT NULL
    UNION ALL
    SELECT row_seq, 'loan_kind', loan_name, loan_kind, NULL
    FROM policy_sheet WHERE loan_kind IS NOT NULL
    UNION ALL
    SELECT row_seq, 'default_rate', loan_name, NULL, $number(default_rate)
    FROM policy_sheet WHERE default_rate IS NOT NULL
    UNION ALL
    SELECT row_seq, 'default_tenure', loan_name, NULL, default_tenure
    FROM policy_sheet WHERE default_tenure IS NOT NULL
    UNION ALL
    SELECT row_seq, 'alias_to', nullif($trimmed(alias_from), ''), $trimmed(alias_to), NULL
    FROM policy_sheet WHERE alias_to IS NOT NULL
)
WHERE term_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY term, term_key ORDER BY row_seq DESC) = 1
