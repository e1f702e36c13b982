"""Data sources: directories, Spark tables, relational databases, delimited files and manifests."""
