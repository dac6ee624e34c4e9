"""Jobs per domain; each query is a function of (spark, data_dir) returning a DataFrame."""
