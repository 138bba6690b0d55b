with source as (
    select distinct on (team_id, season_id) *
    from ${standings_page_load}
    join (select page_id, fetched_at from site_pages) using (page_id)
    join (select ext_id as team_ext_id, min(team_id) as team_id from teams group by ext_id) using (team_ext_id)
    semi join seasons using (season_id)
    order by fetched_at desc, page_id desc, row_no desc
)
select team_id, season_id, coalesce(s.points, t.points) as points, coalesce(s.wins, t.wins) as wins, t.draws, t.losses,
    t.goals_for, t.goals_against, t.goal_diff, t.league_position, if(page_id is null, 'kept', 'updated') as merge_action
from team_seasons t left join source s using (team_id, season_id)
union all
select team_id, season_id, points, wins, draws, losses, goals_for, goals_against, goal_diff, league_position, 'inserted'
from source anti join team_seasons using (team_id, season_id)
