"""Operators that clean and prepare text collections for language-model training."""
