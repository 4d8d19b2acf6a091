"""Machine learning models trained on the catalogue and listening history."""
