with read as (
    select *,
        [
            regexp_extract(markup, 'href=["'']([^"'']*)', 1)
            for markup in regexp_extract_all(row_html, '(?s)<a\s.*?</a>')
            if contains(markup, '/en/matches/') and ${text_of_markup} ilike '%match report%'
        ][1] as report,
        cells[list_position(names, 'Score')] as score,
        split(score, if(len(split(score, '–')) = 2, '–', '-')) as halves,
        cells[list_position(names, 'Date')] as day,
        cells[list_position(names, 'Home')] as home_team,
        cells[list_position(names, 'Away')] as away_team,
        [cells[list_position(names, name)] for name in ['xG', 'xG.1']] as xg
    from ${table_rows}
    where page_kind = 'fixtures'
)
select page_id, row_no, season_id,
    coalesce(nullif(regexp_extract(report, '/([0-9a-f]{8})/', 1), ''), report) as match_ext_id,
    try_cast(day as date) as match_date, home_team, away_team,
    if(len(halves) = 2, try_cast(halves[1] as int), null) as home_score,
    if(len(halves) = 2, try_cast(halves[2] as int), null) as away_score,
    try_cast(xg[1] as decimal(4, 2)) as home_xg,
    try_cast(xg[2] as decimal(4, 2)) as away_xg,
    cells[list_position(names, 'Venue')] as venue,
    fetched_at, is_current
from read
where score is not null and report is not null and home_team is not null and away_team is not null
    and regexp_full_match(day, '\d{4}-\d\d-\d\d') and match_date is not null
    and (len(halves) <> 2 or list_bool_and([regexp_full_match(trim(half), '\d{1,9}') for half in halves]))
    and list_bool_and([
        figure is null or regexp_full_match(figure, '\d+(\.\d+)?') and try_cast(figure as double) <= 99.99
        for figure in xg
    ])
