"""Data sources and sinks: landed files, stored tables, the catalog and CSV exports."""
