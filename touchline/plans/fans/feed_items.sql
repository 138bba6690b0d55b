with follows as (select * from user_follows semi join app_users using (user_id)),
goals as (select * from ${event_dedupe} join league_matches using (match_id) where event_type = 'Goal'),
alerts as (
    select user_id, followed_at, goals.* from goals join follows using (team_id)
    union all
    select user_id, followed_at, goals.* from goals join follows using (player_id)
)
select user_id, 'match_result' as activity_type, match_id as related_match_id, null::bigint as event_id,
    arg_max(team_id, side) as related_team_id, null::bigint as related_player_id, match_date as created_at,
    'Full time: ' || if(side = 'H', scored || '-' || conceded, conceded || '-' || scored) as title,
    null::int as event_minute
from ${appearances} join follows using (team_id)
where scored is not null and conceded is not null and (followed_at > match_date) is not true
group by user_id, match_id, match_date, title
union all
select distinct user_id, 'goal', match_id, event_id, team_id, player_id, match_date,
    concat('Goal', ' in minute ' || event_minute), event_minute
from alerts
where (followed_at > match_date) is not true
