"""Entry point for ``python -m greengold`` and ``spark-submit``."""

from greengold.cli import main

if __name__ == "__main__":
    main()
