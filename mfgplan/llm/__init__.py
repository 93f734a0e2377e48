"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or conversations:

* ``personal_data``: finds personal data by weak supervision.
* ``line_dedup``: drops lines that a large share of a site's pages repeats.
* ``near_duplicates``: groups near-identical documents by SimHash fingerprints.
* ``url_filters``: judges URLs by a rule list and by rules mined from labelled URLs.
* ``token_files``: writes token ids as flat binary files and reads them back.
* ``token_counts``: counts tokens per document without keeping their ids.
* ``chat_format``: turns reply trees into formatted conversations with a loss mask.
* ``decontamination``: finds benchmark passages in documents, small edits included.
* ``byte_bpe``: byte-level BPE encoding and decoding.
* ``quality_rules``: a table of quality thresholds as one projection.
* ``merkle_manifest``: a hash tree over a dataset, with proofs, that tells changed rows.
* ``vector_codes``: short codes for embeddings by product quantisation.
* ``shingle_join``: links documents that share most of their word shingles.

``jobs`` runs each operator over the tables of one folder. All operators read null texts as empty and
ignore columns they do not use, whatever those are called.
"""
