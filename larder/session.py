"""SparkSession setup for the command-line entry points."""

import logging

from pyspark.sql import SparkSession


def start_session(name: str) -> SparkSession:
    """Set up logging and return a session. Master, memory and tuning are left to `spark-submit`."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    return SparkSession.builder.appName(f"larder {name}").getOrCreate()
