"""Sources and sinks: landed whitespace text, header CSV exports and CSV folders."""
