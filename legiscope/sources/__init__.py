"""Reading landed tables and pages; writing snapshots, stores and results."""
