with anchors as (
    select page_id, url, unnest(found) as markup, generate_subscripts(found, 1) as place
    from (select *, regexp_extract_all(html, '(?s)<a\s.*?</a>') as found from ${fetched_pages} where is_current)
),
links as (
    select *, regexp_extract(markup, 'href=["'']([^"'']*)', 1) as href, ${text_of_markup} as link_text from anchors
),
kinds as (
    select *,
        case
            when contains(href, '/en/squads/') then 'squad'
            when contains(href, '/en/players/') then 'player'
            when contains(href, '/en/matches/') and link_text ilike '%match report%' then 'match'
        end as link_kind
    from links
)
select page_id, row_number() over (partition by page_id order by place)::int as link_no, link_kind, link_text,
    if(href like '/%', regexp_extract(url, '^\w+://[^/]*'), '') || replace(href, '&amp;', '&') as link_url,
    nullif(regexp_extract(href, '/([0-9a-f]{8})/', 1), '') as ext_id
from kinds
where link_kind is not null
