"""CLI entry point for ``python -m fishladder``."""

from fishladder.cli import main

if __name__ == "__main__":
    main()
