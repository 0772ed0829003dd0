"""Entry point for ``python -m lessonlens`` and for ``spark-submit``."""

from lessonlens.cli import main

if __name__ == "__main__":
    main()
