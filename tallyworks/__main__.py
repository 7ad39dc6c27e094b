"""Entry point for ``python -m tallyworks`` and ``spark-submit``."""

from tallyworks.cli import main

if __name__ == "__main__":
    main()
