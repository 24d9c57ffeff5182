WITH named AS (
    SELECT *, first_name || ' ' || last_name AS rep
    FROM $rep_performance_by_quarter
    WHERE employee_id IS NOT NULL
)
SELECT employee_id, year || ' Q' || quarter AS period, rep,
       (dense_rank() OVER (ORDER BY rep))::INT AS list_position, revenue
FROM named
