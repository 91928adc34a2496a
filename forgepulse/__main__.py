"""Entry point for ``python -m forgepulse`` and spark-submit."""

from forgepulse.cli import main

if __name__ == "__main__":
    main()
