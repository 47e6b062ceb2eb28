"""Run a corpus job over a folder of Parquet tables."""

import argparse

from rollcall.llm import jobs
from rollcall.session import build_session

JOBS = {
    "secrets": jobs.secret_report,
    "quality": jobs.quality_verdicts,
    "toxicity": jobs.toxicity_scores,
    "licenses": jobs.license_report,
    "tokens": jobs.token_digests,
    "urls": jobs.url_verdicts,
    "near-copies": jobs.near_copies,
    "languages": jobs.language_predictions,
    "exact-copies": jobs.exact_copies,
    "packing": jobs.packing_plan,
    "sequences": jobs.training_sequences,
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m rollcall.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args()
    JOBS[options.job](build_session(), options.data).write.parquet(options.output)
