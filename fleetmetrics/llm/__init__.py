"""Jobs that prepare text for training language models.

Every job takes DataFrames and returns DataFrames. Nothing outside this subpackage
imports it, so it can be left out of an installation.
"""
