"""Entry point for ``python -m quarterbook`` and for ``spark-submit``."""

from quarterbook.cli import main

if __name__ == "__main__":
    main()
