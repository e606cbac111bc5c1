"""Jobs over a folder of tables; each returns a DataFrame and writes what it must."""
