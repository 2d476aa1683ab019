"""Text-to-SQL training data: filtering, dialect augmentation, schema text, prompts,
encoding, and scoring of model generations."""
