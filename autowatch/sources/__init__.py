"""Sources and sinks: stored tables, landed API responses, flat files."""
