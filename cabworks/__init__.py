"""cabworks: a Spark-native trip analytics engine.

Monthly trip deliveries are loaded into a bronze layer with lineage, cleaned and
labelled into silver, modelled into a star schema in gold and published as
indicators per vendor and month. Every step is a DataFrame transformation, so
Catalyst plans and Spark distributes all of the work.
"""

__version__ = "0.1.0"
