"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of an input folder.  ``text_arrays`` has the
vectorised handling of UTF-8 bytes that several operators share.
"""
