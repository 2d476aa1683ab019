"""Patient risk requests: validation, feature conforming, scoring and explanations."""
