select * exclude (rank_sequential, rank_shared), row_number() over (order by rank_sequential) as board_rank
from ${leaderboard_rebuild}
where total_predictions > 0
