"""Trips on the road network: snapping, routing, geometry and the mapped trip table."""
