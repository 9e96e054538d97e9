"""Operators that prepare a text corpus for training language models. See ``README.md`` in this folder."""
