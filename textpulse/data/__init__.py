"""A small default lexicon and modifier list, for trying the scorer without tables.

The values are our own choices; real jobs load a full lexicon table.
"""
