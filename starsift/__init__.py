"""Product-review analytics on Spark: load, tag, search and report."""
