with latest as (
    select distinct on (user_id, prediction_type) * from user_predictions
    where created_at is not null
    order by created_at desc, prediction_id desc
)
select user_id, prediction_type, prediction_id as last_prediction_id, created_at as last_created_at,
    coalesce(created_at <= timestamp '2024-11-30', true) as can_submit,
    if(can_submit, null, created_at + interval 24 hours) as next_available
from (select user_id, unnest(['match_outcome', 'season_performance']) as prediction_type from app_users where is_active)
left join latest using (user_id, prediction_type)
