"""Operators that prepare web text for language-model training.

Each module holds one operator on DataFrames; ``jobs`` runs them over stored tables.
Words are everywhere what ASCII white space separates, unless a module says otherwise.
"""
