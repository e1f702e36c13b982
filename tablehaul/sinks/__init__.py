"""Data sinks: warehouse tables, relational database tables and delimited extracts."""
