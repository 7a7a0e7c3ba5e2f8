"""Data sources and sinks: the table store, landed files, HTTP and JDBC."""
