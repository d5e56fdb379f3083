"""Preparing text for training language models, one operator per module.

``quality`` grades documents; ``exact``, ``near`` and ``repeats`` remove whole
copies, near copies and repeated passages; ``private`` finds personal data;
``urls`` filters pages; ``simhash`` fingerprints; ``bpe`` encodes and decodes;
``packing`` and ``shards`` lay tokens and documents out for training.  ``jobs``
holds an entry point for each, taking a session and a folder of tables.
"""
