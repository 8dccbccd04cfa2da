"""CLI entry point for `python -m verandah` and `spark-submit`."""

from verandah.cli import main

if __name__ == "__main__":
    main()
