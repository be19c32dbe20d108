"""Sources and sinks: stored tables, stream records and archived CSV lines."""
