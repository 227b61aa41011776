"""Jobs over the named input tables; each job takes (spark, tables_dir)."""
