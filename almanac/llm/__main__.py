"""Run a corpus job from the command line: ``python -m almanac.llm <job> <data_dir> [options]``."""

from almanac.cli import main

if __name__ == "__main__":
    main(packages=["almanac.llm"])
