"""Models for imputing missing catalog values and discovering structure in the catalog."""
