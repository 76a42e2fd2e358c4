"""Sources and sinks: topics, line streams, tables and batch outputs."""
