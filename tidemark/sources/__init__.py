"""Sources and sinks: table reads with declared schemas, landed payloads, stores."""
