"""Tests for the kerbflow library."""
