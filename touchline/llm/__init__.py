"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Unless documented otherwise, each operator returns its input rows with result columns added. Result columns overwrite
existing columns of the same name. All other columns pass through unchanged, regardless of their names.
"""
