"""Table schemas, readers and the layered tables that jobs write to."""
