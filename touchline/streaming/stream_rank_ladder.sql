select total_points, count(*) as n_fans, rank_shared from ${leaderboard_rebuild} group by total_points, rank_shared
