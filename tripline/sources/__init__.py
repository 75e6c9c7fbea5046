"""Sources and sinks: standard tables, landed files and their footers, downloads."""
