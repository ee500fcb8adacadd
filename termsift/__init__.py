"""termsift: term counting, TF-IDF indexing and keyword search on Spark DataFrames.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so the same plan runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
