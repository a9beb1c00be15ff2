SELECT row_number() OVER (ORDER BY entry_no) - 1 AS list_position, app_id, name, genre, price_tier,
       price_usd, tags, include_reason, data_warning
FROM game_catalog
