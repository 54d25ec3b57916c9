"""Weekly zone KPIs and their serving tables."""
