"""Sources and sinks: input tables, the JSON object tree and the output table store."""
