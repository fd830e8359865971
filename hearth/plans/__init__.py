"""End-to-end jobs. Each public job takes ``(spark, root)``, reads the tables under ``root``
and returns a lazy ``DataFrame``; the DataFrame-level presets they compose are exposed too."""
