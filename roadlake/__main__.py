"""CLI entry point. Run `python -m roadlake`, or pass this file to `spark-submit`."""

from roadlake.cli import main

if __name__ == "__main__":
    main()
