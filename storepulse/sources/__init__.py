"""Sources and sinks: stored tables, text logs, message topics and result tables."""
