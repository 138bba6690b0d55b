with entrants as (
    select season_id, team_id, row_number() over (partition by season_id order by team_id)::int as league_position
    from (select distinct season_id, team_id from ${appearances})
    semi join seasons using (season_id)
    semi join teams using (team_id)
)
select season_id, team_id, 0 as points, 0 as wins, 0 as draws, 0 as losses, 0 as goals_for, 0 as goals_against,
    0 as goal_diff, league_position
from entrants anti join team_seasons using (season_id, team_id)
