"""Table sources and sinks: declared-schema scans and the per-municipality stage store."""
