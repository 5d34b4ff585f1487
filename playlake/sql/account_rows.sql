SELECT * REPLACE (
    lower(@trimmed(email)) AS email,
    @read_int(age) AS age,
    @title_case(country) AS country,
    @title_case(state_province) AS state_province,
    @title_case(city) AS city,
    @read_date(subscription_start_date) AS subscription_start_date,
    @read_boolean(is_active) AS is_active,
    @read_fractional(monthly_spend, DOUBLE) AS monthly_spend,
    @read_timestamp(created_at) AS created_at
)
FROM (SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM $1)
