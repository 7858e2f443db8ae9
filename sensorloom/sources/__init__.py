"""Table sources and sinks: folders, the session catalog, relational databases and document collections."""
