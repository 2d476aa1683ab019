"""Video statistics responses and comment sentiment."""
