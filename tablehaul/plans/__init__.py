"""Multi-step jobs that combine sources, operators and sinks: staging, loads and SQL scripts."""
