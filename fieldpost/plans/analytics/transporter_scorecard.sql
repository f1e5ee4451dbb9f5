WITH parcels AS (
    SELECT upper(trim(transporter, ' ')) AS carrier, docket_no, min(dispatch_date) AS left_on,
           bool_or(status = 'Return') AS returned,
           if(max(delivery_date) >= left_on, max(delivery_date) - left_on, NULL)::INT AS days
    FROM ({{dated_lines}})
    WHERE transporter IS NOT NULL AND docket_no IS NOT NULL
    GROUP BY carrier, docket_no
)
SELECT carrier, strftime(left_on, '%Y-%m') AS period, count(*) AS n_parcels, count(*) FILTER (returned) AS n_returned,
       n_returned / n_parcels AS return_rate, count(days) AS n_timed, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(days) + 9) // 10] AS p90_days
FROM parcels
WHERE left_on IS NOT NULL
GROUP BY carrier, period
