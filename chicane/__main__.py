"""Entry point for ``python -m chicane`` and for ``spark-submit``."""

from chicane.cli import main

if __name__ == "__main__":
    main()
