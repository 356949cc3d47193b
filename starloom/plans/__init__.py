"""The HR warehouse and the jobs built on it.

``warehouse`` builds and publishes the eight dimensions and the fact;
``marts`` and ``access`` publish reporting marts and role-scoped datasets;
``deliveries`` and ``incremental`` ingest delivery files and maintain the
warehouse from them; ``staging_reports``, ``identity`` and ``analytics``
profile the extract and estimate or model over the fact; ``queries`` names
every job as a function of ``(spark, source_dir)``.
"""
