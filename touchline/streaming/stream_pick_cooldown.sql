select user_id, prediction_type,
    count(*) filter (accepted) as n_accepted,
    count(*) filter (not accepted) as n_refused,
    arg_max(request_id, received_at) filter (accepted) as last_accepted_request_id,
    max(next_available) as next_available
from ${pick_cooldown}
group by user_id, prediction_type
