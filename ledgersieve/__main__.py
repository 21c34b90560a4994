"""Entry point for ``python -m ledgersieve`` and ``spark-submit``."""

from ledgersieve.cli import main

if __name__ == "__main__":
    main()
