nullif(array_to_string([
    trim(piece, ' ') FOR piece IN string_split(regexp_replace(COLUMNS('.*_addr$'), '[\r\n]', '', 'g'), ';')
    IF regexp_full_match(piece, ' *[\w+-]+(\.[\w+-]+)*@[\w-]+(\.[\w-]+)* *')
], ','), '') AS "\0s"
