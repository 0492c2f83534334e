"""Column expressions: distances, bearings and time arithmetic."""
