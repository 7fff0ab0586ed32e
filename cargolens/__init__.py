"""cargolens: Spark-native preparation, modelling and scoring of cargo bills of lading.

The library estimates the USD value of shipped cargo from arrival month, HS code,
goods description and weight. Every operator is a ``DataFrame -> DataFrame``
function or a ``pyspark.ml`` stage; jobs in :mod:`cargolens.plans` compose them.
"""

__version__ = "0.1.0"
