"""Training corpus preparation: filtering, deduplication, sanitisation and tokenisation.

Each operator has its own module and works on any DataFrame; ``jobs`` applies them to the
tables in a data directory. Unless documented otherwise, an operator returns one row per input row,
treats null text as empty, and overwrites input columns that share a name with an output column.
"""
