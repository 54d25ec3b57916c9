"""Readers for the platform's tables and message logs."""
