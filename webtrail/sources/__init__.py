"""Export schemas and readers, table writers, and export validation."""
