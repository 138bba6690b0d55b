-- DuckDB's lower() does not know that a Greek word ends in a different sigma, so both sigmas count as one here.
with uses as (
    select page_name, count(*) as n_uses
    from (select unnest([home_team, away_team]) as page_name from ${fixtures_page_load})
    group by page_name
)
select page_name, n_uses,
    case when bool_or(team_name = page_name) then 'exact' when count(team_id) > 0 then 'caseless' else 'none' end
        as matched_by,
    coalesce(min(team_id) filter (team_name = page_name), min(team_id)) as team_id,
    count(team_id) as n_candidates
from uses left join teams on replace(lower(team_name), 'ς', 'σ') = replace(lower(page_name), 'ς', 'σ')
group by page_name, n_uses
