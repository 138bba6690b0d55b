select * exclude (assists), rank() over (partition by season_id order by goals desc)::int as season_rank
from ${player_seasons}
where goals > 0
qualify season_rank <= 10
