"""Document filters for secrets, toxicity and quality."""
