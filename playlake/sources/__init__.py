"""Data sources and sinks: source databases, lake tables, cursors and the catalog."""
