select user_id, username,
    count(prediction_id) as total_predictions,
    count(*) filter (is_correct) as correct_predictions,
    coalesce(sum(points_earned), 0)::bigint as total_points,
    floor(10000 * correct_predictions / greatest(total_predictions, 1) + 0.5) / 100 as accuracy_percentage,
    row_number() over (order by total_points desc, user_id) as rank_sequential,
    rank() over (order by total_points desc) as rank_shared
from app_users left join user_predictions using (user_id)
group by user_id, username
