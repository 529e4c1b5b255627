"""Rent estimation from comparable listings, on Spark.

The input is a table of *pairs*. Each row joins an *object*, the listing being priced (``a_`` columns), to an
*analog*, a comparable listing (``b_`` columns).
"""

__version__ = "0.1.0"
