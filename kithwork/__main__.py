"""Run a job from the command line: ``python -m kithwork --help``."""

from kithwork.cli import main

if __name__ == "__main__":
    main()
