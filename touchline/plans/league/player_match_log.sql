with activity as (
    select match_id, player_id, arg_min_null(team_id, event_id) as event_team_id,
        count(*) filter (event_type = 'Goal') as goals,
        count(*) filter (event_type = 'Assist') as assists,
        count(*) filter (event_type = 'Yellow Card') as yellow_cards,
        count(*) filter (event_type = 'Red Card') as red_cards,
        sum(xg) as xg, sum(xa) as xa
    from ${event_dedupe}
    where player_id is not null
    group by match_id, player_id
)
select match_id, player_id, season_id, match_date, coalesce(l.team_id, event_team_id) as team_id,
    case coalesce(l.team_id, event_team_id) when home_team_id then 'H' when away_team_id then 'A' end as side,
    is_starter, minutes_played, coalesce(goals, 0) as goals, coalesce(assists, 0) as assists,
    coalesce(yellow_cards, 0) as yellow_cards, coalesce(red_cards, 0) as red_cards,
    xg::decimal(14, 3) as xg, xa::decimal(14, 3) as xa
from ${latest_lineups} l
full join activity using (match_id, player_id)
join league_matches using (match_id)
