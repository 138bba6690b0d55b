with sighted as (
    select team_ext_id as ext_id, last(team_name order by fetched_at, page_id, row_no) as name
    from ${standings_page_load} join site_pages using (page_id)
    group by team_ext_id
),
source as (
    select min(ext_id) as ext_id, name from sighted s
    where not exists (from teams t where t.team_name = s.name and t.ext_id is distinct from s.ext_id)
    group by name
)
select team_id, ext_id, coalesce(name, team_name) as team_name, stadium_name, city,
    case when team_id is null then 'inserted' when name is null then 'kept' else 'updated' end as merge_action
from teams full join source using (ext_id)
