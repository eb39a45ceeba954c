"""Entry point for ``python -m tricktally`` and ``spark-submit``."""

from tricktally.cli import main

if __name__ == "__main__":
    main()
