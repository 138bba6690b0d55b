with checks (table_name, row_id, outcomes) as (
    select 'teams', team_id, [
        ('team_name', 'length', length(team_name) > 100),
        ('stadium_name', 'length', length(stadium_name) > 100),
        ('city', 'length', length(city) > 100)
    ] from teams
    union all
    select 'players', player_id, [
        ('full_name', 'length', length(full_name) > 150),
        ('nationality', 'length', length(nationality) > 50),
        ('player_position', 'enum', player_position not in ('Goalkeeper', 'Defender', 'Midfielder', 'Forward')),
        ('height_cm', 'range', height_cm not between 1 and 249),
        ('weight_kg', 'range', weight_kg not between 1 and 199),
        ('shirt_number', 'range', shirt_number not between 1 and 99)
    ] from players
    union all
    select 'league_matches', match_id, [
        ('venue', 'length', length(venue) > 100),
        ('home_score', 'range', home_score < 0),
        ('away_score', 'range', away_score < 0),
        ('attendance', 'range', attendance < 0),
        ('p_home', 'range', forecast.p_home not between 0 and 1),
        ('p_draw', 'range', forecast.p_draw not between 0 and 1),
        ('p_away', 'range', forecast.p_away not between 0 and 1)
    ] from league_matches
    union all
    select 'app_users', user_id, [
        ('username', 'length', length(username) not between 3 and 50),
        ('email', 'pattern', not regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')),
        ('full_name', 'length', length(full_name) > 150)
    ] from app_users
    union all
    select 'user_predictions', prediction_id, [
        ('prediction_type', 'enum', prediction_type not in (
            'season_winner', 'top_scorer', 'top_assists', 'golden_boot', 'match_outcome', 'season_performance'
        ))
    ] from user_predictions
)
select table_name, row_id, outcome[1] as column_name, outcome[2] as rule
from (select table_name, row_id, unnest(outcomes) as outcome from checks)
where outcome[3]
