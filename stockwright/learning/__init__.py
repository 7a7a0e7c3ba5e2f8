"""Machine learning models trained on the catalogue and order history."""
