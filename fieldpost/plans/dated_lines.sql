-- The request lines with their three dates read; null where the text has none of the four forms.
SELECT * EXCLUDE (days) REPLACE (days[1] AS request_date, days[2] AS dispatch_date, days[3] AS delivery_date)
FROM (
    SELECT *, list_transform([request_date, dispatch_date, delivery_date], lambda t: CAST(CASE
        WHEN contains(t, '0000') THEN NULL
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(t, '%d-%b-%Y')
    END AS DATE)) AS days
    FROM request_lines
)
