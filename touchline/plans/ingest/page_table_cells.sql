select page_id, row_no, col_no::int as col_no, names[col_no] as column_name, cells[col_no] as cell_text
from (select *, generate_subscripts(cells[:len(names)], 1) as col_no from ${table_rows} where is_current)
