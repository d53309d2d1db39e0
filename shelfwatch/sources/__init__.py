"""Table readers, version selection over commit logs, and sinks."""
