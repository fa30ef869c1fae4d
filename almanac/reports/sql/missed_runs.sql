WITH runs AS (
    SELECT DISTINCT dataset_name, run_date FROM downloads JOIN dataset_catalog USING (dataset_name)
), days AS (
    SELECT dataset_name,
           first_run + unnest(range(1, (SELECT max(run_date) FROM downloads) - first_run + 1))::INT AS due_date
    FROM (SELECT dataset_name, min(run_date) AS first_run FROM runs GROUP BY dataset_name)
)
SELECT dataset_name, due_date, max(run_date) FILTER (run_date < due_date) AS previous_run_date,
       min(run_date) FILTER (run_date > due_date) AS next_run_date
FROM days JOIN runs USING (dataset_name)
WHERE isodow(due_date) = 5
GROUP BY dataset_name, due_date
HAVING NOT bool_or(run_date = due_date)
