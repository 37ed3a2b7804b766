"""Range sources and sinks: CSV folders, in-memory pairs, JDBC tables and search documents."""
