select *
from (
    select count(*) as n_matches, count(*) filter (result = 'H') as n_home_wins,
        count(*) filter (result = 'D') as n_draws, count(*) filter (result = 'A') as n_away_wins
    from ${match_outcomes_extract}
)
positional join (
    select count(*) as n_team_seasons, count(distinct season) as n_seasons, count(distinct team) as n_teams
    from ${team_season_extract}
)
