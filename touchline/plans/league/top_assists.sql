select * exclude (goals), rank() over (partition by season_id order by assists desc)::int as season_rank
from ${player_seasons}
where assists > 0
qualify season_rank <= 10
