"""Text preprocessing for language-model training: extraction, cleaning, deduplication and packing.

No other part of the library imports this package, and it is the only one that requires Python on
the executors.
"""
