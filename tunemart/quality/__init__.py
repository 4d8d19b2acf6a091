"""Data quality reports for the inputs and the stored star schema."""
