-- User dimension: earliest sign-up per folded email; latest edit (or the sign-up) supplies names and phone.
WITH log AS (
    SELECT DISTINCT * FROM account_changes
), signups AS (
    SELECT *, lower(trim(email)) AS email_key FROM log
    WHERE change_kind = 'register' AND email IS NOT NULL AND trim(email) <> ''
), first_per_email AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY changed_at, change_id) AS rn FROM signups
    ) WHERE rn = 1
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS rn2 FROM first_per_email
    ) WHERE rn2 = 1
), edits AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM log
        WHERE change_kind = 'update'
    ) WHERE rn = 1
)
SELECT w.user_id, w.email_key AS email,
       CASE WHEN e.user_id IS NULL THEN w.first_name ELSE e.first_name END AS first_name,
       CASE WHEN e.user_id IS NULL THEN w.last_name ELSE e.last_name END AS last_name,
       CASE WHEN e.user_id IS NULL THEN w.phone ELSE e.phone END AS phone,
       w.changed_at AS created_at,
       COALESCE(e.changed_at, w.changed_at) AS updated_at
FROM winners w LEFT JOIN edits e ON e.user_id = w.user_id
