"""Input table definitions, CSV I/O and versioned output folders."""
