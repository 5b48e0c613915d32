"""I/O for tables with explicit schemas, raw file formats, job outputs and crash-safe table updates."""
