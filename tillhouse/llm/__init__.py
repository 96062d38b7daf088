"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and sharding.

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless documented otherwise, an operator returns
every input row once, with all its columns; a result column replaces an input column of the same name.
"""
