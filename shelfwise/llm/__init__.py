"""Operators that prepare text corpora for language-model training: duplicate
removal, search, filtering, formatting, tokenising and storage of token ids."""
