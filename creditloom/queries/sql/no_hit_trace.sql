-- The ladder steps that fired.
SELECT lead_id, step_no, decision, income FROM no_hit_income_steps WHERE fired
