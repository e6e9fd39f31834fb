"""Text corpus preparation for language-model training: filtering, mixing and packing.

This subpackage is optional; nothing else in the library imports it. Its operators take and return
DataFrames, and ``queries`` applies each of them to a directory of tables.
"""
