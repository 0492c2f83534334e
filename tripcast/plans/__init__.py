"""Jobs over a tables directory, each a function of (spark, tables_dir)."""
