WITH spans AS (
    SELECT *, job_ref IN (SELECT job_ref FROM ingest_raw UNION SELECT job_ref FROM ingest_acc)
                  AS is_loaded
    FROM job_windows WHERE date_from < date_to
), counted AS (
    SELECT bound, count(job_ref) AS queued_windows, count(*) FILTER (is_loaded) AS loaded_windows
    FROM (SELECT date_from AS bound FROM spans UNION SELECT date_to FROM spans)
    LEFT JOIN spans ON date_from <= bound AND bound < date_to
    GROUP BY ALL
), changes AS (
    SELECT * FROM counted
    QUALIFY [queued_windows, loaded_windows]
        IS DISTINCT FROM lag([queued_windows, loaded_windows]) OVER (ORDER BY bound)
)
SELECT bound AS span_from, lead(bound) OVER (ORDER BY bound) AS span_to, queued_windows,
       loaded_windows
FROM changes
QUALIFY span_to IS NOT NULL
