"""Trip distance statistics and gravity models of origin-destination flows."""
