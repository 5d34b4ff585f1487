WITH RECURSIVE members AS MATERIALIZED (FROM @accounts(users) WHERE user_id IS NOT NULL),
contacts AS MATERIALIZED (
    SELECT user_id, 'email ' || email AS contact FROM members WHERE contains(email, '@')
    UNION ALL
    SELECT user_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM members WHERE regexp_matches(phone, '[0-9]')
),
links AS MATERIALIZED (
    SELECT DISTINCT unnest([user_id, hub]) AS near, unnest([hub, user_id]) AS far
    FROM (SELECT user_id, min(user_id) OVER (PARTITION BY contact) AS hub FROM contacts)
),
reach (user_id, near) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT user_id, far FROM reach JOIN links USING (near)
)
SELECT user_id, min(near) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
