SELECT division_code,
       (row_number() OVER (PARTITION BY division_code ORDER BY sum(quantity) DESC, item_code))::INT AS position,
       item_code, first(sku_name ORDER BY row_id) FILTER (sku_name IS NOT NULL) AS sku_name,
       sum(quantity)::BIGINT AS units, count(DISTINCT doctor_code) AS n_doctors,
       coalesce(sum(quantity) FILTER (status = 'Delivered'), 0) / sum(quantity) AS fill_rate,
       sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY division_code) AS share
FROM request_lines
WHERE division_code IS NOT NULL AND item_code IS NOT NULL AND quantity > 0
GROUP BY division_code, item_code
QUALIFY position <= 10
