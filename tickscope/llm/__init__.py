"""Operators for preparing language-model training data: tokenising, language
identification, deduplication, search, mixing, text classifiers and token files."""
