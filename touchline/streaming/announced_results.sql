select user_id, home_team_id, away_team_id, match_date as created_at,
    if(bool_or(team_id = home_team_id), home_team_id, away_team_id) as related_team_id
from league_matches
join user_follows on team_id in (home_team_id, away_team_id) and coalesce(followed_at <= match_date, true)
semi join app_users using (user_id)
where home_score is not null and away_score is not null
group by user_id, home_team_id, away_team_id, match_date
