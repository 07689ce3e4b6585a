"""Operators for preparing text corpora: archives, language, mixing, near
duplicates, personal data, toxicity, packing and fingerprints."""
