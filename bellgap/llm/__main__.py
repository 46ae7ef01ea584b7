"""Command-line entry point for the corpus jobs: `python -m bellgap.llm JOB DATA_DIR`."""

import sys

from bellgap.cli import main
from bellgap.llm import jobs

JOBS = (
    jobs.archive_revisits,
    jobs.document_fingerprints,
    jobs.embedding_duplicates,
    jobs.personal_data,
    jobs.quality_scores,
    jobs.simhash_duplicates,
    jobs.source_mix,
    jobs.token_counts,
    jobs.token_round_trips,
    jobs.toxicity_scores,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
