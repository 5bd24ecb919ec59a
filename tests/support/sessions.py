"""Spark session configuration for tests."""

# Simulate large data by keeping small inputs in multiple partitions and forcing shuffle joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
}


def create_session(spark, settings):
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
