select match_id, match_date::date as match_date, home.team_name as home_team, away.team_name as away_team,
    event_minute as minute, event_type, xg, full_name as player_name, player_position as position,
    own.team_name as player_team
from ${event_dedupe} e
join league_matches using (match_id)
join players using (player_id)
join teams home on home.team_id = home_team_id
join teams away on away.team_id = away_team_id
join teams own on own.team_id = e.team_id
