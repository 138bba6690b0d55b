"""Table sources and sinks: dumps, the warehouse, CSV files and a database."""
