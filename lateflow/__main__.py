"""CLI entry point for ``python -m lateflow`` and ``spark-submit lateflow/__main__.py``."""

from lateflow.cli import main

if __name__ == "__main__":
    main()
