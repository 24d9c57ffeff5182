"""Entry point for the text jobs and reports, via `python -m tillhouse.llm` or spark-submit."""

import sys

JOB_MODULES = ("llm.jobs", "llm.queries")
