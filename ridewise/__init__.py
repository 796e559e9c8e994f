"""ridewise: bike-share trip analytics and duration modelling on Apache Spark.

The library turns raw ride exports (tables or zipped CSV archives) into a typed
ride table, cleans and enriches it with station data, derives calendar and
distance features, summarises distributions, clusters rides into typical
routes, and trains, tunes, diagnoses and saves trip-duration models.  Every
step is a DataFrame-to-DataFrame function or a Spark ML stage, so Catalyst and
the cluster do the heavy lifting.
"""

__version__ = "0.1.0"
