"""Taximeter records: cleaning, projection onto the city grid and demand per grid cell."""
