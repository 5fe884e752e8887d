"""Entry point for ``python -m medlattice`` and ``spark-submit``."""

from medlattice.cli import main

if __name__ == "__main__":
    main()
