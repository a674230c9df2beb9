"""Operators that prepare text for training language models.

Deduplication (exact, near, repeated passages), classification (language, toxicity,
quality), tokenisation, packing and nearest-neighbour search.  Each module holds one
operator; :mod:`tidemark.llm.queries` applies them to whole tables.
"""
