"""Sources and sinks: declared table schemas, CSV landing files, pages and versioned tables."""
