"""Training-data preparation: deduplication, filtering, mixing and serialisation of text."""
