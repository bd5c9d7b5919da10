"""Sources and sinks: declared-schema table reads, landed API pages, layer writes."""
