"""Entry point for `python -m coachyard` and for `spark-submit`."""

from coachyard.cli import main

if __name__ == "__main__":
    main()
