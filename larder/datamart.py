"""Data mart entry point that runs only the extract or the load step."""

import argparse
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from larder.config import Config
from larder.plans.steps import run_step
from larder.session import start_session


def main(
    argv: Sequence[str], spark: SparkSession | None = None, config: Config | None = None
) -> int:
    """Run the selected step and return the exit code: 0 on success, 1 for invalid arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m larder.datamart", description=__doc__, allow_abbrev=False
    )
    parser.add_argument("--mode", required=True, choices=["extract", "load"])
    parser.add_argument("--config", type=Path, default="larder.toml")
    try:
        options = parser.parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    config = config or Config.from_toml(options.config.read_text())
    run_step(spark or start_session(options.mode), config, options.mode)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
