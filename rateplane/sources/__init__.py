"""Sources and sinks: landed feed files, HTTP fetch, JSON records and JDBC."""
