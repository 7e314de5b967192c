"""Domain-independent Spark helpers that keep large jobs balanced and restartable."""
