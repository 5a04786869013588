"""Sources and sinks: table scans with declared schemas, payload parsing, stores and exports."""
