"""Sources and sinks: stored tables, CSV exports, JSON lines, the report store and JDBC."""
