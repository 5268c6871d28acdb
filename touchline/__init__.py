"""touchline: football match, club, player and transfer analytics on Spark.

The library loads the raw football source tables, refines them through bronze,
silver and gold layers, repairs missing club names, computes the five analysis
models (standings, club win records, formations, transfer histories) and the
dashboard reports built on them, and checks data quality. Every step is a
DataFrame function, so Catalyst plans the whole chain from scan to result.
"""

__version__ = "0.1.0"
