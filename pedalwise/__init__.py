"""pedalwise: bike-share demand analytics on Spark.

Raw trip, weather and holiday data are typed, deduplicated and cleaned,
joined into enriched trips and rolled up into demand marts, all as
composable ``DataFrame -> DataFrame`` functions on built-in Spark operators.
"""

__version__ = "0.1.0"
