"""Read input tables and write results as monthly tables, versioned tables and CSV."""
