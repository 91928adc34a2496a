SELECT cntrb_id, unnest(aliases, recursive := true) FROM contributors
