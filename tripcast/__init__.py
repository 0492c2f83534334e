"""Trip analytics and travel-time prediction on Apache Spark.

``sources`` reads the trip tables, ``functions`` holds column expressions,
``operators`` the DataFrame operators, ``plans`` the jobs over a tables
directory and ``streaming`` the Structured Streaming jobs.
"""
