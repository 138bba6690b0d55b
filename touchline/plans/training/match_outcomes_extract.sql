select match_id, match_date::date as match_date, home.team_name as home_team, away.team_name as away_team,
    home_score as home_score_final, away_score as away_score_final,
    case when home_score > away_score then 'H' when home_score < away_score then 'A' else 'D' end as result,
    home_xg::double as home_xg, away_xg::double as away_xg, venue, attendance, season_year as season,
    h.points as home_points, h.wins as home_wins, h.draws as home_draws, h.losses as home_losses,
    h.goals_for as home_gf, h.goals_against as home_ga, h.goal_diff as home_gd,
    a.points as away_points, a.wins as away_wins, a.draws as away_draws, a.losses as away_losses,
    a.goals_for as away_gf, a.goals_against as away_ga, a.goal_diff as away_gd
from league_matches m
join seasons on seasons.season_id = m.season_id
join teams home on home.team_id = home_team_id
join teams away on away.team_id = away_team_id
join team_seasons h on h.season_id = m.season_id and h.team_id = home_team_id
join team_seasons a on a.season_id = m.season_id and a.team_id = away_team_id
where home_score is not null and away_score is not null
