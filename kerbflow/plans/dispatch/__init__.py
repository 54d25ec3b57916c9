"""Dispatch replays: taxi availability and request-to-taxi matching."""
