"""Table sources and sinks: typed workspace reads, snapshots, the request log."""
