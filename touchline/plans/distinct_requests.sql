select r.*,
    row_number() over (order by received_at, request_id) as turn,
    coalesce(is_active, false) as by_active_user,
    coalesce(is_active and is_admin, false) as by_admin
from (select distinct on (request_id) * from api_requests) r
left join app_users using (user_id)
