"""Preparing text corpora for training language models.

Each module holds one operation on a table of documents (``doc_id``, ``text``):
token files, token counts, packing, quality and toxicity scores, fingerprints,
chat formatting, personal data, near duplicates and benchmark decontamination.
``queries`` applies them to a folder of tables.
"""
