"""Entry point for `python -m roadpulse` and `spark-submit`."""

from roadpulse.cli import main

if __name__ == "__main__":
    main()
