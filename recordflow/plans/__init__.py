"""Complete jobs, each a function of (spark, root folder of the tables)."""
