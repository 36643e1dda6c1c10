"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``labels`` of a folder.
"""
