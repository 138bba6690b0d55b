with sightings as (
    select f.*, home.team_id as home_team_id, away.team_id as away_team_id,
        row_number() over (order by fetched_at, page_id, row_no) as turn
    from ${fixture_rows} f
    join teams home on home.team_name = home_team
    join teams away on away.team_name = away_team
    semi join seasons using (season_id)
    where is_current
),
source as (
    select match_ext_id as ext_id, arg_min(s, turn) as oldest, arg_max(s, turn) as newest from sightings s group by 1
)
select match_id, ext_id, match_date, season_id, home_team_id, away_team_id,
    if(newest is null, home_score, newest.home_score) as home_score,
    if(newest is null, away_score, newest.away_score) as away_score,
    home_xg, away_xg, venue, if(newest is null, 'kept', 'updated') as merge_action
from league_matches left join source using (ext_id)
union all
select null, ext_id, oldest.match_date, oldest.season_id, oldest.home_team_id, oldest.away_team_id, newest.home_score,
    newest.away_score, oldest.home_xg, oldest.away_xg, oldest.venue, 'inserted'
from source anti join league_matches using (ext_id)
