"""Analytics reports on song plays, listeners and sessions."""
