"""tarmac: flight-delay analytics on Spark.

Cleans landed flight and weather records, matches flights to the nearest
weather report in time, derives calendar and holiday features, summarises
delays by weekday, hour, carrier, airport and cause, and trains and applies
delay models - all with Spark DataFrames, Spark SQL, MLlib and Structured
Streaming.
"""

__version__ = "0.1.0"
