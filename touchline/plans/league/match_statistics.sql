select match_id, home.team_name as home_team, away.team_name as away_team, home_score || '-' || away_score as score,
    match_date, home_xg, away_xg, home_score::bigint + away_score as total_goals,
    (select count(*) from ${distinct_events} e where e.match_id = m.match_id and event_type like '%Card') as total_cards
from league_matches m
join teams home on home.team_id = home_team_id
join teams away on away.team_id = away_team_id
where home_score is not null and away_score is not null
