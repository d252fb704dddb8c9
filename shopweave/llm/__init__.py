"""Corpus preprocessing for language model training: filtering, deduplication and packing.

Nothing else in the library depends on this package. ``shopweave.llm.jobs`` applies the operators to
a corpus directory, and ``python -m shopweave.llm`` runs those jobs.

Every text operator processes full documents of any length, treats null text as empty, and decodes
invalid UTF-8 as U+FFFD. Other columns pass through unchanged. Output columns overwrite input
columns of the same name. Empty input produces an empty result.
"""
