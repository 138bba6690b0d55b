select * from ${entity_lookup}
