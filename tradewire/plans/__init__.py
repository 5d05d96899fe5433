"""Jobs over the stored tables: each function takes (spark, root) and returns a
DataFrame, where ``root`` is the folder holding the tables as Parquet."""
