with engagements as (
    select team_id, 'follow' as channel, user_id from user_follows
    union all
    select predicted_team_id, 'prediction', user_id from user_predictions
    union all
    select unnest([team_id, away_team_id]), 'pick', user_id
    from api_requests
    where route in ('pick_match', 'pick_season')
)
select team_id, coalesce(channel, 'any') as channel, count(distinct user_id) as fans
from engagements semi join teams using (team_id)
where user_id is not null
group by team_id, rollup (channel)
