"""Entry point for ``python -m daymark`` and ``spark-submit``."""

from daymark.cli import main

if __name__ == "__main__":
    main()
