"""Operators for preparing training text: tokens, near-duplicates, licences,
URL rules, quality, languages, vector search, source mixing and chat windows."""
