"""Document tokens, TF-IDF retrieval, nearest vectors and scrape-log parsing."""
