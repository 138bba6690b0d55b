select * replace (regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g') as html),
    row_number() over (partition by url order by fetched_at desc, page_id desc) = 1 as is_current
from site_pages
where http_status = 200 and html is not null
