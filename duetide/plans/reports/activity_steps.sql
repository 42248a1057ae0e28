-- A company's breakdowns on two consecutive calendar days, with the earlier day's accountant.
WITH days AS (SELECT company_id, day, accountant, breakdown FROM $company_days)
SELECT a.company_id, a.accountant, b.day, a.breakdown AS from_state, b.breakdown AS to_state
FROM days a
JOIN days b ON b.company_id = a.company_id AND b.day = a.day + 1
