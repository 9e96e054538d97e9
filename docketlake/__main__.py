"""Entry point for ``python -m docketlake`` and ``spark-submit``."""

from docketlake.cli import main

if __name__ == "__main__":
    main()
