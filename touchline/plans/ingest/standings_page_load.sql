with read as (
    select page_id, row_no, season_id,
        cells[list_position([regexp_matches(name, 'Squad|Team') for name in names], true)] as team_name,
        regexp_extract(regexp_extract(row_html, '[^"'']*/en/squads/[^"'']*'), '/([0-9a-f]{8})/', 1) as linked_id,
        [coalesce(cells[list_position(names, name)], '0') for name in ['Pts', 'W', 'D', 'L', 'GF', 'GA', 'GD']]
            as figures,
        [cells[list_position(names, name)] for name in ['Rk', 'Pos', 'Position']] as positions
    from ${table_rows}
    where is_current and page_kind = 'standings'
),
numbers as (
    select *,
        [try_cast(figure as int) for figure in figures if regexp_full_match(figure, '[+-]?\d{1,9}')] as n,
        [try_cast(place as int) for place in positions if regexp_full_match(place, '[+-]?\d{1,9}')] as places
    from read
)
select page_id, row_no, season_id, team_name,
    coalesce(nullif(linked_id, ''), 'team_' || replace(lower(team_name), ' ', '_')) as team_ext_id,
    n[1] as points, n[2] as wins, n[3] as draws, n[4] as losses, n[5] as goals_for, n[6] as goals_against,
    n[7] as goal_diff, places[1] as league_position
from numbers
where team_name is not null and len(n) = 7
