with best_players as (
    select season_id, event_type, player_id
    from ${distinct_events} join league_matches using (match_id)
    where player_id is not null
    group by season_id, event_type, player_id
    qualify rank() over (partition by season_id, event_type order by count(*) desc) = 1
),
leaders (season_id, prediction_type, leader_id) as (
    select season_id, 'season_winner', team_id from team_seasons where league_position = 1
    union all
    select season_id, unnest(['top_scorer', 'golden_boot']), player_id from best_players where event_type = 'Goal'
    union all
    select season_id, 'top_assists', player_id from best_players where event_type = 'Assist'
),
decided as (
    select season_id, prediction_type, list(leader_id) as leader_ids
    from leaders join seasons using (season_id)
    where end_date < date '2024-12-01'
    group by all
),
judged as (
    select *,
        is_correct is null and leader_ids is not null as settled_now,
        list_contains(leader_ids, if(prediction_type = 'season_winner', predicted_team_id, predicted_player_id)) is true
            as is_right
    from user_predictions left join decided using (season_id, prediction_type)
    where prediction_type in ('season_winner', 'top_scorer', 'golden_boot', 'top_assists')
)
select prediction_id, user_id, season_id, prediction_type, settled_now,
    if(settled_now, is_right, is_correct) as is_correct,
    if(settled_now, is_right::int, points_earned) as points_earned
from judged
