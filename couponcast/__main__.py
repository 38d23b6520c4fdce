"""CLI entry point for ``python -m couponcast``."""

from couponcast.cli import main

if __name__ == "__main__":
    main()
