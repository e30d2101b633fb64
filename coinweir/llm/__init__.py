"""Text preprocessing for language model training: filtering, deduplication, scoring, search and packing.

Document operators expect ``doc_id`` and ``text`` columns. Other columns pass through unless overwritten
by an output column of the same name. Nothing else in the library depends on this package.
"""
