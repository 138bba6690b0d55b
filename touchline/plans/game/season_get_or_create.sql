with years as (
    select year(received_at) as year, year::text as season_year, count(distinct request_id) as n_picks
    from api_requests
    where route in ('pick_match', 'pick_season')
    group by year(received_at)
)
select season_year, season_id,
    if(season_id is null, (select min(league_id) from seasons), league_id) as league_id,
    if(season_id is null, make_date(year, 1, 1), start_date) as start_date,
    if(season_id is null, make_date(year, 12, 31), end_date) as end_date,
    season_id is null as created,
    n_picks
from years left join (select distinct on (season_year) * from seasons order by season_id) using (season_year)
