with pieces as (
    select page_id, url, array_to_string(list_transform(
        regexp_extract_all(url, '[0-9]+|[^0-9]+'),
        lambda p: case when regexp_matches(p, '^[0-9]')
            then concat('0', lpad(length(ltrim(p, '0'))::varchar, 10, '0'), ltrim(p, '0')) else p end
    ), '') as sortable
    from pages
)
select row_number() over (order by encode(sortable) nulls first, page_id) - 1 as pos, page_id, url
from pieces
