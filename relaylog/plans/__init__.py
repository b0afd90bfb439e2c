"""Jobs over stored tables: each function takes a session and a folder of tables."""
