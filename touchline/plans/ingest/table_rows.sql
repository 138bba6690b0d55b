-- The body rows of the data table of every fetched page, current or not.
with tables as (
    select * exclude (html, found), unnest(found) as markup, generate_subscripts(found, 1) as place
    from (select *, regexp_extract_all(html, '(?s)<table.*?</table>') as found from ${fetched_pages})
    where page_kind in ('standings', 'squad', 'fixtures')
),
chosen as (
    select distinct on (page_id) *,
        contains(
            lower(regexp_extract(markup, '^<table[^>]* id=["'']([^"'']*)', 1)),
            case page_kind when 'standings' then 'standings' when 'squad' then 'stats_standard' else 'sched' end
        ) as by_id
    from tables
    where by_id or page_kind = 'fixtures' or page_kind = 'standings' and contains(${text_of_markup}, 'Squad')
    order by by_id desc, place
),
lines as (
    select page_id, unnest(found) as row_html, generate_subscripts(found, 1) - 1 as row_no
    from (
        select page_id,
            regexp_extract_all(regexp_extract(markup, '(?s)<thead.*?</thead>'), '(?s)<tr.*?</tr>')[-1:]
            || regexp_extract_all(regexp_extract(markup, '(?s)<tbody.*</tbody>'), '(?s)<tr.*?</tr>') as found
        from chosen
        where contains(markup, '<thead')
    )
),
texts as (
    select *, [${text_of_markup} for markup in regexp_extract_all(row_html, '(?s)<t[hd]\b.*?</t[hd]>')] as cells
    from lines
),
headers as (
    select page_id, cells as header,
        list_transform(cells, lambda name, place:
            name || coalesce('.' || nullif(len([earlier for earlier in cells[:place] if earlier = name]) - 1, 0), '')
        ) as names
    from texts
    where row_no = 0
)
select page_id, row_no::int as row_no, page_kind, url, season_id, fetched_at, is_current, row_html, names, cells
from texts join headers using (page_id) join chosen using (page_id)
where cells is distinct from header
