-- Fresh leads' accounts with blanks filled, closed ones zeroed and repeats ranked.
SELECT * EXCLUDE (institution),
    row_number() OVER (PARTITION BY lead_id, sanction, opened, institution ORDER BY row_seq)
        AS duplicate_rank
FROM (
    SELECT row_seq, lead_id, institution, coalesce(date_closed > DATE '1970-01-01', false) AS closed,
        coalesce(CASE WHEN date_closed IS NULL THEN sanction_amount END, 0) AS sanction,
        coalesce(CASE WHEN date_closed IS NULL THEN current_balance END, 0) AS balance,
        coalesce(CASE WHEN date_closed IS NULL THEN installment_amount END, 0) AS instalment,
        coalesce(CASE WHEN date_closed IS NULL THEN no_of_installments END, 0) AS reported_count,
        CASE
            WHEN date_closed IS NOT NULL OR $on_list(institution, waived)
                OR $on_list(loan_category, shg_group) THEN 0
            ELSE coalesce(past_due_amount, 0) + coalesce(writtenoff_amount, 0) END AS past_due,
        coalesce(date_opened, DATE '1970-01-01') AS opened,
        coalesce(date_reported, DATE '1970-01-01') AS reported,
        if($missing(term_frequency) OR term_frequency = '0', 'Monthly', term_frequency) AS frequency
    FROM tradelines
    WHERE lead_id IN (SELECT lead_id FROM prepared_leads WHERE fresh)
)
