"""Entry point for `spark-submit` and `python -m loadcast`."""

from loadcast.cli import main

if __name__ == "__main__":
    main()
