"""CLI entry point: run ``python -m sightmill``, or pass this file to ``spark-submit``."""

from sightmill.cli import main

if __name__ == "__main__":
    main()
