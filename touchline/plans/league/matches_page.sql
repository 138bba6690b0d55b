select * exclude (page_no) from ${match_cards} where page_no = 1
