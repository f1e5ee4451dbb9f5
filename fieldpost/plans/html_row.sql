-- The list `cells` as one escaped table row.
'<tr>' || array_to_string(list_transform(cells, lambda cell: '<td>' || replace(replace(replace(replace(replace(
    coalesce(cell, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') || '</td>'), '')
|| '</tr>'
