WITH archived AS (SELECT typed.* FROM archive_readings WHERE complete)
SELECT * FROM archived
UNION ALL
SELECT * FROM silver WHERE ano NOT IN (SELECT ano FROM archived)
