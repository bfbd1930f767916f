"""Run a corpus job from the command line."""

from tallyline import cli
from tallyline.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs([jobs]))
