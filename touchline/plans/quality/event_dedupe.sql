select match_id, event_id, event_minute, event_type, player_id, team_id, xg, xa, count(*) over copies as n_copies
from match_events
window copies as (partition by match_id, event_minute, event_type, player_id, team_id)
qualify event_id = min(event_id) over copies
