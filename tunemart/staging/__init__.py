"""Parse raw text into typed staging tables and quarantine malformed records."""
