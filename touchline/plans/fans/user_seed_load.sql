select username, user_id, email, full_name, false as inserted from app_users
union all
select username, null, email, full_name, true
from (select turn, payload.* from ${distinct_requests} where route = 'register')
anti join app_users using (username)
where username is not null and email is not null
qualify row_number() over (partition by username order by turn) = 1
