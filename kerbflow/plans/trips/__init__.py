"""Recorded trips: curation, audits, paths, pricing and scoring."""
