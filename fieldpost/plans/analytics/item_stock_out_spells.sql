WITH weekly AS (
    SELECT *, date_trunc('week', request_date)::DATE AS monday FROM ({{dated_lines}})
    WHERE item_code IS NOT NULL AND request_date IS NOT NULL
), short_weeks AS (
    SELECT item_code, monday, lag(monday) OVER (PARTITION BY item_code ORDER BY monday) AS short_before
    FROM weekly
    GROUP BY item_code, monday
    HAVING 3 * count(*) FILTER (status = 'Out of stock') >= count(*)
), spells AS (
    SELECT *, count(*) FILTER (short_before IS DISTINCT FROM monday - 7)
                  OVER (PARTITION BY item_code ORDER BY monday) AS spell
    FROM short_weeks
)
SELECT item_code, min(monday) AS first_week, max(monday) AS last_week, count(DISTINCT monday) AS n_weeks,
       count(*) AS n_lines, count(DISTINCT request_id) AS n_requests, count(DISTINCT division_code) AS n_divisions,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units
FROM weekly JOIN spells USING (item_code, monday)
WHERE status = 'Out of stock'
GROUP BY item_code, spell
