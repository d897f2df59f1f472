"""Operators for preparing language-model training text, built on DataFrames of documents.

Each module holds one operator and the ready-made job that applies it to a folder of tables:
``token_counts``, ``hash_ring``, ``web_archive``, ``exact_dedup``, ``passage_dedup``, ``bpe``,
``license_scan``, ``near_duplicates``, ``quality_rules``, ``packing``, ``vector_codes``, ``token_alignment`` and
``quality_classifier``. Helpers shared by them are in
``arrays`` (vectorised words and hashes), ``pretokens`` (the split of byte-level tokenizers),
``vocabulary`` (merge tables) and ``frames`` (DataFrame plumbing).
"""
