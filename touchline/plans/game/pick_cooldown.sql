with recursive picks as materialized (
    select request_id, user_id, if(on_match, 'match_outcome', 'season_performance') as prediction_type,
        received_at, turn
    from ${checked_requests}
    where status = 'ok' and route like 'pick%'
),
clocks (user_id, prediction_type, turn, clock) as (
    select user_id, prediction_type, 0::bigint, max(created_at)
    from (select distinct user_id, prediction_type from picks)
    left join user_predictions using (user_id, prediction_type)
    group by user_id, prediction_type
    union all
    select user_id, prediction_type, min(picks.turn), min(received_at)
    from clocks join picks using (user_id, prediction_type)
    where clock is null or received_at >= clock + interval 24 hours
    group by user_id, prediction_type
)
select request_id, user_id, prediction_type, received_at,
    max(clocks.turn) = picks.turn as accepted,
    max(clock) + interval 24 hours as next_available
from picks join clocks using (user_id, prediction_type)
where clocks.turn <= picks.turn
group by request_id, user_id, prediction_type, received_at, picks.turn
