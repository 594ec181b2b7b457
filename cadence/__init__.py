"""cadence: a Spark-native warehouse builder for music-catalogue extracts.

Nested artist, album and track records (as an extraction job lands them) are
flattened into raw tables, kept as typed staging tables, and turned into
dimensions with surrogate keys, bridge tables, a calendar, a track fact and
type-2 history. Everything is expressed with DataFrame operators so Catalyst
and adaptive execution plan the work on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
