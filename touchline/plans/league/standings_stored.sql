with filled as (
    select season_id, team_id, league_position,
        coalesce(columns(['wins', 'draws', 'losses', 'goals_for', 'goals_against', 'goal_diff', 'points']), 0)::bigint
    from team_seasons
)
select season_id, team_id, season_year, league_name, team_name, league_position, wins + draws + losses as played,
    wins, draws, losses, goals_for, goals_against, goal_diff, points
from filled join teams using (team_id) join seasons using (season_id)
