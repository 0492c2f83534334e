"""Reading the trip tables with declared schemas."""
