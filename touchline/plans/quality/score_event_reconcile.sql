select match_id,
    home_score::bigint + away_score as score_goals,
    count(*) filter (event_type = 'Goal') as raw_goals,
    count(distinct (event_minute, player_id, team_id)) filter (event_type = 'Goal') as distinct_goals,
    case
        when raw_goals = score_goals then 'agrees'
        when distinct_goals = score_goals then 'doubled'
        when count(event_id) = 0 then 'no_events'
        when distinct_goals < score_goals then 'missing'
        else 'surplus'
    end as status
from league_matches left join match_events using (match_id)
where home_score is not null and away_score is not null
group by match_id, home_score, away_score
