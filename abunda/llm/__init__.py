"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator; ``queries`` applies them to the tables of a
corpus folder.
"""
