SELECT if(list_contains(list(store_id), count(*) + 1), max(store_id), count(*)) + 1 FROM store
