"""profilelink: entity-profile linking and clustering on Spark DataFrames.

Sources read N-Triples lines and tables, operators turn subjects or rows into
text profiles, token sets and vectors, link similar profiles with exact or
MinHash similarity joins, group links into clusters and score them.  Every
operator takes and returns DataFrames and runs distributed.
"""

__version__ = "0.1.0"
