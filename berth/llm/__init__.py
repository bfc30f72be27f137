"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings) and the job that
applies it to a folder of tables. The modules stand on their own; what they share is in
``support`` (durable intermediate tables, bounded word memories) and ``classes`` (chaining
similar items into classes).
"""
