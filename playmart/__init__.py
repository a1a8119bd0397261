"""playmart: a Spark-native warehouse for a music-streaming app.

Raw JSON event logs and song files are loaded into typed staging tables, reshaped into a
song-play star schema (one fact, four dimensions) and queried for listening analytics, data
quality reports, graph features, approximate dashboards and models. Every job is expressed with
the DataFrame API so Catalyst and adaptive execution choose the physical plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
