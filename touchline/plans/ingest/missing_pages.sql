with wanted (url, page_kind) as (
    select standings_url, 'standings' from seasons
    union
    select replace(standings_url, 'League-Stats', 'schedule/League-Scores-and-Fixtures'), 'fixtures' from seasons
    union
    select link_url, link_kind from ${page_links} join site_pages using (page_id)
    where ext_id is not null and (page_kind, link_kind) in (('standings', 'squad'), ('fixtures', 'match'))
)
select url, wanted.page_kind, count(page_id) as n_attempts,
    last(http_status order by fetched_at, page_id) as last_status, max(fetched_at) as last_attempt_at
from wanted left join site_pages using (url)
where url is not null
group by url, wanted.page_kind
having last(
    regexp_matches(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>', '', 'g'),
        '<(?i:table)[\s/>]|<(?i:div\s([^>]*\s)?class)\s*=\s*(["'']([^"'']*\s)?)?scorebox[\s"''>]'
    )
    order by fetched_at, page_id
) filter (http_status = 200 and html is not null) is not true
