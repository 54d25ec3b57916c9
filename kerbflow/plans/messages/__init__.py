"""Message log processing: parsing, late data, ping validation and 30-second demand windows."""
