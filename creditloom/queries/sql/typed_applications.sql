-- Application snapshots with typed values and the names of the unreadable ones.
SELECT row_seq, snapshot_date, lead_id,
    $date(a.coapp_cb_date) AS coapp_cb_date, $date(a.cams_date) AS cams_date,
    $number(a.mfi_credit_score) AS mfi_credit_score,
    nullif($number(a.household_income), 0) AS household_income,
    nullif($number(a.family_income), 0) AS family_income,
    $number(a.revised_installment) AS revised_installment,
    coalesce($number(a.revised_installment) / nullif($number(a.household_income), 0), 0) AS foir,
    concat_ws(',',
        if($missing(a.coapp_cb_date) OR $date(a.coapp_cb_date) IS NOT NULL, NULL, 'coapp_cb_date'),
        if($missing(a.cams_date) OR $date(a.cams_date) IS NOT NULL, NULL, 'cams_date'),
        if($missing(a.mfi_credit_score) OR $number(a.mfi_credit_score) IS NOT NULL,
            NULL, 'mfi_credit_score'),
        if($missing(a.household_income) OR $number(a.household_income) IS NOT NULL,
            NULL, 'household_income'),
        if($missing(a.family_income) OR $number(a.family_income) IS NOT NULL, NULL, 'family_income'),
        if($missing(a.revised_installment) OR $number(a.revised_installment) IS NOT NULL,
            NULL, 'revised_installment')) AS bad_fields
FROM applications a
