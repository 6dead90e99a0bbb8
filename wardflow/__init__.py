"""Hospital patient-flow ingestion, warehousing and analytics on Apache Spark.

Admission and discharge messages are ingested raw (bronze), cleaned into events (silver), loaded
into a star schema with bed and stay state (gold) and served as KPI views.
"""

__version__ = "0.1.0"
