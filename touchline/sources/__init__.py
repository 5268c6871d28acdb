"""Sources and sinks: source tables, CSV exports, lake layers, the name cache and JDBC."""
