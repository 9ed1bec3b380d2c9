"""Table reads, CSV feed scans and sinks."""
