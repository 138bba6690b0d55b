with sighted as (
    select match_ext_id, count(*) as n_sightings,
        first(f order by fetched_at, page_id, row_no) as oldest,
        last(f order by fetched_at, page_id, row_no) as newest
    from ${fixture_rows} f
    group by match_ext_id
)
select match_ext_id, oldest.season_id, oldest.match_date, oldest.home_team, oldest.away_team, newest.home_score,
    newest.away_score, oldest.home_xg, oldest.away_xg, n_sightings, newest.fetched_at as last_fetched_at
from sighted
