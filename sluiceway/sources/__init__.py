"""Sources and sinks: files, tables, keyed stores, databases and external connectors."""
