select team_name as team, season_year as season, points, wins, draws, losses, goals_for, goals_against, goal_diff,
    league_position as position, league_name as league, country
from team_seasons join teams using (team_id) join seasons using (season_id)
where league_id is not null
