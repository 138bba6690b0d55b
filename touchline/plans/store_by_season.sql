with filed as (
    select 'team_seasons' as name, season_id from team_seasons
    union all select 'league_matches', season_id from league_matches
    union all select 'match_lineups', season_id from match_lineups left join league_matches using (match_id)
    union all select 'match_events', season_id from match_events left join league_matches using (match_id)
)
select season_id,
    count(*) filter (name = 'team_seasons') as team_seasons,
    count(*) filter (name = 'league_matches') as league_matches,
    count(*) filter (name = 'match_lineups') as match_lineups,
    count(*) filter (name = 'match_events') as match_events
from filed
group by season_id
