"""Exact partition-based Jaccard similarity join over word shingles (Deng, Li, Wen and Feng, 2015).

``segments`` implements the pigeonhole filter, ``candidates`` generates candidates, ``tiles`` co-locates them,
``verification`` compares them, and ``join`` exposes the public operators.
"""
