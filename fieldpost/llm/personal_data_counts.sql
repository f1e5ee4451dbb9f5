WITH digits AS (
    SELECT doc_id, coalesce(text, '') AS text,
           [regexp_replace(m, '[^0-9]', '', 'g') FOR m IN regexp_extract_all(text, '[0-9]([\x20-]?[0-9])+')] AS cards,
           [regexp_replace(m, '[^0-9]', '', 'g') FOR m IN regexp_extract_all(text, '\+[0-9][\x20().0-9-]+[0-9]')] AS phones
    FROM documents
)
SELECT doc_id,
       len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')) AS n_email,
       len([m FOR m IN regexp_extract_all(text, '[0-9]+(\.[0-9]+){3}')
            IF list_max(string_split(m, '.')::DOUBLE[]) <= 255]) AS n_ip,
       coalesce(len([m FOR m IN cards IF len(m) BETWEEN 12 AND 19 AND list_sum([
           if(place % 2 = 1, m[-place]::INT, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][m[-place]::INT + 1])
           FOR place IN generate_series(1, len(m))]) % 10 = 0]), 0) AS n_card,
       coalesce(len([m FOR m IN phones IF len(m) BETWEEN 9 AND 15]), 0) AS n_phone
FROM digits
