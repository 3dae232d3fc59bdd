"""Preparing a text corpus for language-model training: cleaning, filtering, near-duplicate
and repeated-text removal, tokenisation, packing and web archives."""
