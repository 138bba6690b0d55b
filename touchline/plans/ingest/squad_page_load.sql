with read as (
    select *,
        cells[list_position(names, 'Player')] as full_name,
        regexp_extract(regexp_extract(row_html, '[^"'']*/en/players/[^"'']*'), '/([0-9a-f]{8})/', 1) as player_ext_id,
        regexp_replace(cells[list_position(names, 'Nation')], ' [A-Z]{3}$', '') as nation,
        try_cast(regexp_extract(cells[list_position(names, 'Age')], '^(\d{1,9})(\.\d+)? ?(-|$)', 1) as int) as age,
        cells[coalesce(list_position(names, '#'), list_position(names, 'Num'))] as shirt
    from ${table_rows}
    where is_current and page_kind = 'squad'
)
select page_id, row_no, season_id, nullif(regexp_extract(url, '/([0-9a-f]{8})/', 1), '') as team_ext_id, player_ext_id,
    full_name,
    case upper(cells[list_position(names, 'Pos')][:2])
        when 'GK' then 'Goalkeeper' when 'DF' then 'Defender' when 'FW' then 'Forward' else 'Midfielder'
    end as player_position,
    if(length(nation) >= 3, upper(nation[:3]), null) as nationality,
    make_date(year(fetched_at) - if(age < 1000, age, null), 1, 1) as dob,
    try_cast(regexp_extract(shirt, '^(\d{1,9})(\.\d+)?$', 1) as int) as shirt_number
from read
where full_name is not null and player_ext_id <> ''
