select user_id, app_users.username, email, full_name, coalesce(is_admin, false) as is_admin, profile_picture_url,
    created_at,
    coalesce(total_points, 0) as total_points,
    coalesce(total_predictions, 0) as total_predictions,
    coalesce(correct_predictions, 0) as correct_predictions,
    coalesce(accuracy_percentage, 0) as accuracy_percentage,
    board_rank
from app_users left join ${stream_leaderboard} using (user_id)
