"""One function per named job: ``job(spark, root, ...) -> DataFrame``.

``root`` is a history folder holding ``<table>.parquet`` for every table in
``fleetmetrics.schemas.TABLES``. Every function only builds the plan; nothing is
computed until the caller acts on the result.
"""
