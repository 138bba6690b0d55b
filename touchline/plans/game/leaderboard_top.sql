select user_id, rank_sequential as board_rank, username, total_points, total_predictions, correct_predictions,
    accuracy_percentage
from ${leaderboard_rebuild}
where rank_sequential <= 100
