-- Users older than 30 joined on name to jobs with id above 10.
SELECT u.id AS user_id, u.name AS user_name, j.company AS user_company, u.age AS user_age
FROM app_users u JOIN job_posts j ON u.name = j.name
WHERE u.age > 30 AND j.id > 10
ORDER BY u.id
