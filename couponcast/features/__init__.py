"""Model inputs derived from the logs: row, count, entity and history features."""
