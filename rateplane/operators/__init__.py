"""DataFrame -> DataFrame operators of the load: transforms, fact, SCD2, staging, reports."""
