"""Jobs that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to a folder of tables. Nothing else in the package imports this
subpackage.
"""
