"""Reading, landing, storing and exporting tables."""
