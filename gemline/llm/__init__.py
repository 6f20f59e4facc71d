"""Jobs that prepare large text collections for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source``, ...) or of conversations, and ``queries`` holds the jobs
that apply them to a folder of Parquet tables.  Nothing outside this
subpackage imports it.
"""
