"""Data quality checks that are trained on earlier releases and persisted for use on later ones."""
