"""Serving tables, and the dashboards and audits that read them."""
