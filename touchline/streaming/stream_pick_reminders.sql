select * from (
    select user_id, prediction_type, next_available as available_at, request_id from ${pick_cooldown} where accepted
    union all
    select user_id, prediction_type, next_available, null from ${pick_eligibility} where not can_submit
)
where available_at <= (select max(received_at) from api_requests)
