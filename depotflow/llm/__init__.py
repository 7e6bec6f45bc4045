"""Preparing text for language-model training: cleaning, duplicates, scores, mixing, packing.

Every operator takes and returns DataFrames.  ``queries`` applies each one to
the whole ``documents`` or ``embeddings`` table of a snapshot folder.
"""
