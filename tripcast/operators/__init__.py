"""DataFrame operators over trips, points, statistics and models."""
