SELECT id AS loan_id, loan_amount FROM {live_loans} WHERE loan_amount < 0
