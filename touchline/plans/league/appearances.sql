select match_id, season_id, match_date, 'H' as side, home_team_id as team_id, away_team_id as opponent_id,
    home_score as scored, away_score as conceded
from league_matches
union all
select match_id, season_id, match_date, 'A', away_team_id, home_team_id, away_score, home_score
from league_matches
