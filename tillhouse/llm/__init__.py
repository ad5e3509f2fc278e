"""Text corpus preprocessing for language model training.

Each operator is a module that takes and returns DataFrames:

- ``language_id``: language identification using rank-order profiles.
- ``quality``: low-quality text detection using an isolation forest over rule-based features.
- ``near_duplicates``: near-duplicate clustering using an exact parity-sketch join.
- ``personal_data``: detection of personal data (PII) and terms that reveal it, in pure Spark SQL.
- ``language_model``: text likelihood scoring with a hashed maximum-entropy model.
- ``bpe``: byte-pair encoding and decoding.
- ``packing``: fixed-length training sequence packing using bulk-synchronous best fit.
- ``token_files``: token ID storage with Simple-8b encoding.
- ``warc``: web archives with one Zstandard frame per record.
- ``neighbours``: nearest-neighbour search over embeddings using collision counting.

``queries`` applies them to a folder of tables. Nothing else in the library imports this package.
"""
