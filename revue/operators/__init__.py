"""Table operators: ``DataFrame -> DataFrame`` steps of the review jobs."""
