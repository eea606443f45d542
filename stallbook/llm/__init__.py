"""Training-data operators: archives, language, quality, toxicity, duplicates, leaks, tokens."""
