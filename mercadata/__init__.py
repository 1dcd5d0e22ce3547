"""Order and logistics analytics on Spark.

Snapshots a marketplace's operational tables into bronze, cleans and enriches them into silver,
builds a star schema in gold, answers revenue, delivery and satisfaction questions over it, and
trains and applies a model that flags in-flight orders at risk of arriving late.
"""

__version__ = "0.1.0"
